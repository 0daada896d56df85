"""Column-level business rules."""
