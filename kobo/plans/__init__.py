"""Queries and jobs. Each public job is a function of (spark, tables_dir, **parameters)
that reads the sheet tables of ``tables_dir`` and returns a lazy DataFrame."""
