"""Sales and sales search."""
