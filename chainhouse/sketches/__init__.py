"""Approximate aggregations using bounded-size sketches, and a compact transaction hash index."""
