"""Column expressions: labels, gains, calendar parts and offer comparisons."""
