"""Data sources and sinks: CSV exports, Parquet folders and relational databases."""
