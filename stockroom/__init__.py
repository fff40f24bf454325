"""Stockroom: inventory, catalog and cart data jobs for Apache Spark.

``functions``  column expressions for parsing numbers, timestamps, JSON, CSV and URIs
``operators``  reusable DataFrame transformations
``sources``    readers for feeds, delivered files and the shop's tables
``sinks``      writers for files, versioned tables and document stores
``plans``      batch jobs, grouped by domain
``streaming``  streaming jobs that keep tables up to date
"""

__version__ = "0.1.0"
