"""Structured Streaming jobs that process files as they arrive in a landing directory, in any order.

Files can arrive arbitrarily late and must still be processed, so no watermark could evict entries from Spark's state
store, which would grow to hold every hash in the chain. These jobs keep their state in tables partitioned by block
range instead. Each micro-batch reads only the ranges it affects, and its duplicates are merged before the shuffle.
"""
