"""Column expressions: text, numbers, dates, coordinates and keys."""
