"""Jobs: read a source folder, run operators, write tables, return results.

Every job takes ``(spark, source_dir)`` where ``source_dir`` holds the source
tables (``plays.parquet``, ``track_catalog.parquet``, ...).
"""
