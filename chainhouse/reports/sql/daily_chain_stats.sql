WITH block_days AS (
    SELECT local_date, count(*) AS block_count,
           count(*) FILTER (block_number NOT IN (SELECT block_number FROM served_tx)) AS empty_blocks,
           coalesce(sum(gas_used), 0)::BIGINT AS block_gas_used
    FROM served_blocks WHERE local_date IS NOT NULL GROUP BY local_date
)
SELECT block_days.*, count(transaction_hash) AS tx_count, count(*) FILTER (NOT success) AS failed_tx,
       count(transaction_hash) - count(recipient) AS creations,
       try_cast(coalesce(sum(fee_wei), 0) AS DECIMAL(38, 0)) AS fees_wei,
       try_cast(coalesce(sum(value_wei) FILTER (success), 0) AS DECIMAL(38, 0)) AS moved_wei
FROM block_days LEFT JOIN timed_tx USING (local_date)
GROUP BY ALL
