"""Product catalog plans: storefront listings and data quality checks."""
