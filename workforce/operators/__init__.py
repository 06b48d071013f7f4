"""Reusable DataFrame operators: grouped aggregates, trailing windows,
skew-safe rank and lag, and stable fact keys."""
