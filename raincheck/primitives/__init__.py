"""Domain-agnostic DataFrame primitives that stay parallel under heavy key skew."""
