"""Iterative algorithms on the payment graph.

Each iteration is checkpointed to shared storage. This truncates the lineage, tolerates executor loss and puts
plain scans on both sides of each join, so adaptive query execution can split the skewed partitions of hub nodes.
"""
