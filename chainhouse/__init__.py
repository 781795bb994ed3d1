"""Load, search and analyse an account-based blockchain with PySpark."""
