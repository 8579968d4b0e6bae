"""Column expressions: business rules, calendar parts, flags and exact rounding."""
