SELECT block_number, block_hash_hex, "timestamp", count(transaction_hash) AS tx_rows,
       count(transaction_hash) + count(recipient) AS ledger_rows, head AS "checkpoint"
FROM served_blocks
JOIN load_state ON block_number > load_state."checkpoint"
LEFT JOIN served_tx USING (block_number)
WHERE NOT EXISTS (
    SELECT 1 FROM served_tx JOIN load_state ON block_number > load_state."checkpoint"
    GROUP BY block_number, transaction_index HAVING count(*) > 1
)
GROUP BY ALL
