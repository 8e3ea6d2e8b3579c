"""Generic relational operators, independent of the shop's schemas."""
