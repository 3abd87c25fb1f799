"""Orders and revenue."""
