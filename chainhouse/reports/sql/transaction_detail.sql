SELECT transaction_hash_hex, block_number, transaction_index, nonce, from_address_hex, to_address_hex,
       value_string, gas_limit, gas_used, gas_price, transaction_type::BIGINT AS transaction_type, success,
       block_timestamp
FROM served_tx
