SELECT block_number, "timestamp", block_hash_hex FROM served_blocks
