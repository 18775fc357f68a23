"""Readers and writers for Parquet tables, CSV files, JSON timelines and relational databases."""
