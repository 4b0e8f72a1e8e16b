"""Jobs over the raw tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""
