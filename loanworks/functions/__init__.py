"""Column expressions: scoring rules, UTC calendar parts, money sums and status folding."""
