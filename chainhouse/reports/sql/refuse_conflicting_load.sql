WITH offered_blocks AS (SELECT DISTINCT * FROM fork_blocks WHERE block_number > 0),
offered_tx AS (SELECT DISTINCT * FROM fork_transactions SEMI JOIN offered_blocks USING (block_number)),
new_tx AS (
    SELECT * FROM offered_tx ANTI JOIN served_tx USING (transaction_hash)
    WHERE transaction_hash IS NOT NULL AND transaction_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY block_number, transaction_index) = 1
),
clashes AS (
    SELECT 1 FROM (FROM served_tx UNION ALL BY NAME FROM new_tx)
    GROUP BY block_number, transaction_index HAVING count(*) > 1
),
findings AS (
    SELECT 'block_hash_null' AS "rule", count(*) AS violations FROM offered_blocks WHERE block_hash IS NULL
    UNION ALL SELECT 'transaction_hash_null', count(*) FROM offered_tx WHERE transaction_hash IS NULL
    UNION ALL SELECT 'transaction_index_null', count(*) FROM offered_tx WHERE transaction_index IS NULL
    UNION ALL SELECT 'from_address_null', count(*) FROM offered_tx WHERE from_address IS NULL
    UNION ALL SELECT 'position_taken', count(*) FROM clashes
)
SELECT *, max(violations) OVER () > 0 AS refused,
       (SELECT count(*) FROM served_tx) + if(refused, 0, (SELECT count(*) FROM new_tx)) AS tx_rows_after
FROM findings
