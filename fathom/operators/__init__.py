"""Reusable DataFrame operators: profiling, cleaning, features, splits, models and metrics."""
