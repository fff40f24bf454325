"""Inventory ingest job: turns a raw feed into published documents, quarantined rows and a run summary."""
