SELECT term_id,
       CASE WHEN kind <> 'block' THEN 'invalid' WHEN block_number IS NULL THEN 'not_found' ELSE 'found' END AS status,
       block_number, timestamp_cet, gas_used, base_fee_per_gas, chain_id, block_hash_hex, author_hex
FROM terms LEFT JOIN served_blocks ON block_number = number
WHERE page = 'block'
