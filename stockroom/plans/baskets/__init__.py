"""Market basket analysis of add-to-cart events: product popularity and affinity."""
