WITH addresses AS (SELECT address_hex, count(*) AS tx_count, max(block_number) AS latest FROM ledger GROUP BY ALL)
SELECT term_id, kind,
       CASE WHEN kind = 'unsupported' THEN 'unsupported'
            WHEN NOT is_hex THEN 'invalid'
            WHEN coalesce(b.block_number, t.block_number, a.latest) IS NULL THEN 'not_found'
            ELSE 'found' END AS status,
       coalesce(b.block_hash_hex, t.transaction_hash_hex, a.address_hex) AS match_hex,
       coalesce(b.block_number, t.block_number, a.latest) AS block_number,
       coalesce(b."timestamp", t.block_timestamp) AS "timestamp",
       t.transaction_index, t.value_string, a.tx_count
FROM terms
LEFT JOIN served_blocks b ON b.block_number = number
LEFT JOIN served_tx t ON t.transaction_hash_hex = if(kind = 'transaction', normalized, NULL)
LEFT JOIN addresses a ON a.address_hex = if(kind = 'address', normalized, NULL)
