"""Column expressions: business rules, time arithmetic and wire formats."""
