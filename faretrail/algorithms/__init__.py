"""Domain-independent distributed algorithms that tolerate key skew."""
