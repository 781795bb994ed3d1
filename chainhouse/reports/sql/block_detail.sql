SELECT block_number, "timestamp", gas_used, base_fee_per_gas, chain_id, block_hash_hex, author_hex
FROM served_blocks
