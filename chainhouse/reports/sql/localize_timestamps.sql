SELECT block_number, "timestamp", timestamp_cet, local_date FROM exported_blocks
