SELECT transaction_hash_hex, block_number, block_timestamp AS old_timestamp, "timestamp" AS new_timestamp,
       if(recipient IS NULL, 1, 2)::BIGINT AS ledger_rows_updated
FROM served_tx JOIN late_headers USING (block_number)
WHERE block_timestamp IS DISTINCT FROM "timestamp"
