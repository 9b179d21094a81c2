"""Whole queries: each takes (spark, base_dir) and returns a DataFrame."""
