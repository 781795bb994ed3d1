WITH fetched AS (
    SELECT * FROM fork_blocks WHERE block_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY fork_blocks) = 1
),
swaps AS (
    SELECT block_number, block_hash_hex AS old_hash_hex, lower(hex(f.block_hash)) AS new_hash_hex
    FROM served_blocks s JOIN fetched f USING (block_number)
    WHERE s.block_hash <> f.block_hash
),
per_hash AS (
    SELECT * FROM fork_transactions SEMI JOIN swaps USING (block_number)
    WHERE transaction_hash IS NOT NULL AND transaction_index IS NOT NULL AND from_address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY fork_transactions) = 1
),
per_position AS (
    SELECT * FROM per_hash
    QUALIFY row_number() OVER (PARTITION BY block_number, transaction_index ORDER BY transaction_hash) = 1
),
staying AS (SELECT * FROM served_tx ANTI JOIN swaps USING (block_number)),
added AS (SELECT * FROM per_position ANTI JOIN staying USING (transaction_hash)),
kept AS (SELECT * FROM added SEMI JOIN served_tx USING (block_number, transaction_hash))
SELECT *,
       (SELECT count(*) FROM served_tx t WHERE t.block_number = s.block_number) AS removed_tx,
       (SELECT count(*) FROM added t WHERE t.block_number = s.block_number) AS added_tx,
       (SELECT count(*) FROM kept t WHERE t.block_number = s.block_number) AS kept_tx,
       (SELECT count(*) + count(nullif(to_address, ''::BLOB)) FROM added t WHERE t.block_number = s.block_number)
           AS ledger_rows
FROM swaps s
