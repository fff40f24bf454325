"""Inventory collection plans: loads, load previews, rollbacks and exports."""
