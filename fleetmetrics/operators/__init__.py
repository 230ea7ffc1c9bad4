"""DataFrame operators: prepared rentals, joins, the four marts and skew-safe building blocks."""
