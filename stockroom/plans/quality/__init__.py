"""Data quality checks for the inventory feed and for incoming documents from external sources."""
