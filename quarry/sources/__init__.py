"""Readers and writers: landing files, Parquet folders, catalog tables and JDBC."""
