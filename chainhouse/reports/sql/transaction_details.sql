SELECT term_id,
       CASE WHEN length(normalized) IS DISTINCT FROM 64 THEN 'bad_length'
            WHEN NOT is_hex THEN 'not_hex'
            WHEN transaction_hash IS NULL THEN 'not_found'
            ELSE 'found' END AS status,
       transaction_hash_hex, block_number, transaction_index, nonce, from_address_hex, to_address_hex,
       amount.shown AS value_eth, gas_limit, gas_used, gwei.shown AS gas_price_gwei,
       transaction_type::BIGINT AS transaction_type, success, block_timestamp_cet,
       fee.shown AS transaction_fee_eth
FROM terms
LEFT JOIN served_tx ON transaction_hash_hex = if(length(normalized) = 64, normalized, NULL)
LEFT JOIN eth amount ON amount.wei = value_wei
LEFT JOIN eth fee ON fee.wei = fee_wei
LEFT JOIN gwei ON gwei.wei = gas_price
WHERE page = 'tx'
