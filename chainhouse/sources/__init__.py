"""Data sources and sinks: raw exports, the warehouse, text files and the shared scratch folder."""
