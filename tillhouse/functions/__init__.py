"""Column functions for cleaning and casting raw values."""
