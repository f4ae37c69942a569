"""Readers and writers: Parquet tables, CSV, raw text lines, SQLite, JDBC and scratch space."""
