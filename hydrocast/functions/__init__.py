"""Column expressions: line grammar, number parsing, hashing, time and position."""
