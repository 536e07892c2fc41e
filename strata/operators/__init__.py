"""Reusable DataFrame operators: refinement, joins, quality rules and metrics."""
