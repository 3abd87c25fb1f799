"""Active and new devices."""
