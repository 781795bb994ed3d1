"""Queries and transformations over the chain. They return DataFrames and keep identifiers binary."""
