"""Employee document collections."""
