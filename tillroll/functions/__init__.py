"""Column-level helpers: value lists, number parsing, local days, hashing."""
