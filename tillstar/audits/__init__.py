"""Pre- and post-load data quality checks. The load itself never rejects a record."""
