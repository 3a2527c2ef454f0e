"""Reusable DataFrame operators for model comparison."""
