SELECT '0x' || transaction_hash_hex AS transaction_hash_hex, block_number, transaction_index,
       '0x' || from_address_hex AS from_address_hex, '0x' || to_address_hex AS to_address_hex,
       '0x' || lower(hex(input)) AS input_hex, block_timestamp
FROM served_tx
