"""Reusable DataFrame operators: series windows, as-of joins, top-1 choices, splits, scalers."""
