"""Lightweight machine learning models for the shop's data.

Prediction jobs train only on data before their cut-off and return the actual outcome alongside
each prediction, so a model can be evaluated from its own output.
"""
