"""Machine learning models, stored as plain Parquet tables and applied with joins and column expressions."""
