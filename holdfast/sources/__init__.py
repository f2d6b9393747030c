"""Storage I/O: input tables, published tables and scratch space."""
