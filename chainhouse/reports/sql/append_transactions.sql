WITH new_tx AS (
    SELECT * FROM late_tx ANTI JOIN served_tx USING (transaction_hash)
    QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY late_tx) = 1
),
together AS (SELECT *, false AS is_new FROM served_tx UNION ALL BY NAME SELECT *, true AS is_new FROM new_tx),
clashes AS (SELECT 1 FROM together GROUP BY block_number, transaction_index HAVING count(*) > 1 AND bool_or(is_new))
SELECT lower(hex(transaction_hash)) AS transaction_hash_hex, block_number, transaction_index, nonce,
       lower(hex(from_address)) AS from_address_hex, nullif(lower(hex(to_address)), '') AS to_address_hex,
       value_string, value_f64, lower(hex(input)) AS input_hex,
       COLUMNS('^(gas_|transaction_type|max_)')::BIGINT, success, COLUMNS('^(n_input_|chain_id)')::BIGINT,
       block_timestamp
FROM together
WHERE NOT is_new OR NOT EXISTS (FROM clashes)
