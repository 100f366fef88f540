"""Domain-independent DataFrame operations that tolerate skewed keys."""
