"""Domain-independent, skew-tolerant operators that never process a whole group in one task."""
