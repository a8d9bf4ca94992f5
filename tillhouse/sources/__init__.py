"""Readers and writers: Parquet, CSV, JDBC, named tables, journals and JSON reports."""
