WITH new_tx AS (
    SELECT * FROM late_tx ANTI JOIN served_tx USING (transaction_hash)
    QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY late_tx) = 1
),
clashes AS (
    SELECT 1 FROM (SELECT *, false AS is_new FROM served_tx UNION ALL BY NAME SELECT *, true AS is_new FROM new_tx)
    GROUP BY block_number, transaction_index HAVING count(*) > 1 AND bool_or(is_new)
),
late_entries AS (
    SELECT lower(hex(if(direction = 0, from_address, to_address))) AS address_hex, block_number, transaction_index,
           lower(hex(transaction_hash)) AS transaction_hash_hex, direction, in_tx,
           (if(direction = 0, to_address, from_address), value_string, value_f64, success, chain_id) AS content
    FROM (
        SELECT *, unnest(if(to_address IS NULL, [0], [0, 1]))::SMALLINT AS direction
        FROM (SELECT *, false AS in_tx FROM late_tx UNION ALL SELECT *, true FROM new_tx)
    )
)
SELECT address_hex, block_number, transaction_index, transaction_hash_hex, direction,
       CASE WHEN NOT bool_or(in_tx) THEN 'orphaned'
            WHEN min(content) IS DISTINCT FROM min(content) FILTER (in_tx) THEN 'different' END AS issue
FROM late_entries
ANTI JOIN ledger USING (address_hex, transaction_hash_hex, block_number, transaction_index, direction)
WHERE NOT EXISTS (FROM clashes)
GROUP BY 1, 2, 3, 4, 5
HAVING issue IS NOT NULL
