"""Jobs: each takes ``(spark, tables_dir)`` (streams take folders) and returns a DataFrame."""
