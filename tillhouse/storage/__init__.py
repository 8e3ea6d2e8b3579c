"""Table storage with atomic commits."""
