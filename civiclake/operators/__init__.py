"""Domain-agnostic DataFrame operators that tolerate data skew from a hot key."""
