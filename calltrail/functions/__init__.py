"""Column expressions: time parsing, missing-value rule, exact rounding."""
