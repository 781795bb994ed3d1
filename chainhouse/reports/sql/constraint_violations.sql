WITH delivered AS (
    SELECT *, CASE WHEN table_name LIKE '%blocks' THEN block_number::VARCHAR ELSE hex(transaction_hash) END AS row_key
    FROM (
        SELECT 'source_blocks' AS table_name, * FROM source_blocks
        UNION ALL BY NAME SELECT 'late_blocks' AS table_name, * FROM late_blocks
        UNION ALL BY NAME SELECT 'fork_blocks' AS table_name, * FROM fork_blocks
        UNION ALL BY NAME SELECT 'source_transactions' AS table_name, * FROM source_transactions
        UNION ALL BY NAME SELECT 'late_transactions' AS table_name, * FROM late_transactions
        UNION ALL BY NAME SELECT 'fork_transactions' AS table_name, * FROM fork_transactions
    )
),
findings AS (
    SELECT table_name, 'repeated_key' AS "rule" FROM delivered
    WHERE row_key IS NOT NULL GROUP BY table_name, row_key HAVING count(*) > 1
    UNION ALL
    SELECT table_name, 'conflicting_key' FROM (SELECT DISTINCT * FROM delivered)
    WHERE row_key IS NOT NULL GROUP BY table_name, row_key HAVING count(*) > 1
    UNION ALL
    SELECT table_name, 'shared_position' FROM delivered
    WHERE block_number IS NOT NULL AND transaction_index IS NOT NULL
    GROUP BY table_name, block_number, transaction_index HAVING count(DISTINCT transaction_hash) > 1
    UNION ALL SELECT table_name, 'block_number_null' FROM delivered WHERE block_number IS NULL
    UNION ALL SELECT table_name, 'block_hash_null' FROM delivered WHERE block_hash IS NULL
    UNION ALL SELECT table_name, 'transaction_hash_null' FROM delivered WHERE transaction_hash IS NULL
    UNION ALL SELECT table_name, 'transaction_index_null' FROM delivered WHERE transaction_index IS NULL
    UNION ALL SELECT table_name, 'from_address_null' FROM delivered WHERE from_address IS NULL
),
deliveries AS (SELECT unnest(['source', 'late', 'fork']) AS delivery),
checks AS (
    SELECT delivery || '_blocks' AS table_name,
           unnest(['repeated_key', 'conflicting_key', 'block_number_null', 'block_hash_null']) AS "rule"
    FROM deliveries
    UNION ALL
    SELECT delivery || '_transactions',
           unnest(['repeated_key', 'conflicting_key', 'transaction_hash_null', 'block_number_null',
                   'transaction_index_null', 'from_address_null', 'shared_position'])
    FROM deliveries
)
SELECT table_name, "rule", count(findings."rule") AS violations
FROM checks LEFT JOIN findings USING (table_name, "rule")
GROUP BY ALL
