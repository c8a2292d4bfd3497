"""Reusable DataFrame operators: cleaning, joins, ranking, lifecycle, lists, rules."""
