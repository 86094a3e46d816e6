"""End-to-end jobs over a corpus folder; each takes (spark, tables_dir, ...) and returns a DataFrame."""
