WITH screened AS (
    SELECT *,
           CASE WHEN transaction_hash IS NULL OR block_number IS NULL OR transaction_index IS NULL
                     OR from_address IS NULL THEN 'missing_required'
                WHEN octet_length(transaction_hash) <> 32 OR octet_length(from_address) <> 20
                     OR octet_length(to_address) NOT IN (0, 20) THEN 'bad_length'
                WHEN block_number NOT IN (SELECT block_number FROM served_blocks) THEN 'unknown_block'
                WHEN transaction_hash IN (SELECT transaction_hash FROM served_tx) THEN 'already_stored'
                WHEN EXISTS (
                    SELECT 1 FROM served_tx s
                    WHERE s.block_number = f.block_number AND s.transaction_index = f.transaction_index
                ) THEN 'position_taken'
           END AS fault
    FROM (SELECT *, count(*) AS copies FROM fork_transactions GROUP BY ALL) f
)
SELECT lower(hex(transaction_hash)) AS transaction_hash_hex, block_number, transaction_index,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(*) OVER (PARTITION BY fault, transaction_hash) > 1
                 OR count(*) OVER (PARTITION BY fault, block_number, transaction_index) > 1 THEN 'batch_conflict'
            ELSE 'accepted' END AS verdict,
       copies
FROM screened
