WITH pending_blocks AS (SELECT block_number FROM source_blocks JOIN load_state ON block_number > "checkpoint"),
pending_tx AS (SELECT * FROM source_transactions SEMI JOIN pending_blocks USING (block_number))
SELECT "checkpoint" + 1 AS first_block, head AS last_block,
       (SELECT count(*) FROM pending_blocks) AS block_rows,
       (SELECT count(*) FROM pending_tx) AS tx_rows,
       (SELECT count(*) + count(*) FILTER (octet_length(to_address) > 0) FROM pending_tx) AS ledger_rows
FROM load_state
