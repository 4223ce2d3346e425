"""Domain-independent DataFrame operations that are robust to key skew."""
