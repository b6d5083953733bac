"""Readers and writers: typed Parquet tables, landed JSON and CSV, and the star-schema load."""
