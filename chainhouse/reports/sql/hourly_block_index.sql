WITH timed AS (SELECT *, ceil("timestamp" / 3600)::BIGINT * 3600 AS hour_ts FROM served_blocks),
hours AS (SELECT unnest(generate_series(min(hour_ts), max(hour_ts), 3600)) AS hour_ts FROM timed),
heads AS (
    SELECT hour_ts, max(max(block_number)) OVER (ORDER BY hour_ts) AS head_block, count(block_number) AS new_blocks
    FROM hours LEFT JOIN timed USING (hour_ts) GROUP BY hour_ts
)
SELECT hour_ts, head_block, "timestamp" AS head_timestamp, base_fee_per_gas, new_blocks
FROM heads JOIN served_blocks ON block_number = head_block
