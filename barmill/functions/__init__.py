"""Column expressions for string parsing, wall-clock time arithmetic and numeric validation."""
