"""Shopping cart jobs. Each line is one add event at the price in effect then; there are no removals or quantities."""
