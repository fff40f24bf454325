"""Reports on current stock levels, built from the stored collection and the product catalog."""
