"""Built-in reports. Each takes a SparkSession and a data directory and returns a DataFrame with hex identifiers.

Reports that only read the serving tables accept a warehouse in place of the data directory. Those that also read
requests from the data directory take the warehouse as `chain_dir`. Reports that write output take its location
as `output_dir`, which defaults to a new path in the cluster's shared directory.
"""
