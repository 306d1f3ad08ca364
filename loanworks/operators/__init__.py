"""Reusable DataFrame operators: validation, versions, history, quality, skew joins and ranking."""
