WITH news AS (
    SELECT block_number, NULL AS transaction_hash,
           if(block_number IN (SELECT block_number FROM source_blocks), 'changed_header', 'new_block') AS kind
    FROM (FROM late_blocks EXCEPT FROM source_blocks)
    UNION
    SELECT l.block_number, transaction_hash, if(s.block_number IS NULL, 'new_tx', 'moved_tx')
    FROM late_transactions l LEFT JOIN exported_tx s USING (transaction_hash)
    WHERE s.block_number IS DISTINCT FROM l.block_number OR s.transaction_index <> l.transaction_index
)
SELECT block_number, bool_or(kind = 'new_block') AS new_block, bool_or(kind = 'changed_header') AS changed_header,
       count(*) FILTER (kind = 'new_tx') AS new_tx, count(*) FILTER (kind = 'moved_tx') AS moved_tx,
       min(block_number) OVER () - 1 AS replay_checkpoint
FROM news JOIN load_state ON block_number BETWEEN 1 AND head
GROUP BY block_number
