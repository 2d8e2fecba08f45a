"""Column expressions: JSON field access, scores, rounding and test statistics."""
