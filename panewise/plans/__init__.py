"""Whole jobs over a folder of message tables; each takes (spark, tables_dir) and returns a DataFrame."""
