"""Readers for feeds, delivered files, document exports and the shop's internal tables."""
