"""Reusable operators: first-row dedupe, top-k (global and per group), distribution statistics, joins."""
