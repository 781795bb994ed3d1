SELECT transaction_hash_hex, block_number, transaction_index, value_string, block_timestamp FROM served_tx
