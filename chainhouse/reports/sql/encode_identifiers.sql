SELECT block_number, '0x' || block_hash_hex AS block_hash_hex, '0x' || author_hex AS author_hex, gas_used,
       '0x' || lower(hex(extra_data)) AS extra_data_hex, "timestamp", base_fee_per_gas, chain_id
FROM served_blocks
