WITH prices AS (
    SELECT block_number, sum(gas_price)::DOUBLE / count(gas_price) / 1e9 AS avg_gas_price_gwei
    FROM served_tx GROUP BY ALL
)
SELECT request_id, block_number, timestamp_cet, gas_used, base_fee_per_gas, chain_id, block_hash_hex,
       author_hex, avg_gas_price_gwei
FROM date_requests
JOIN served_blocks ON local_date BETWEEN start_date AND coalesce(end_date, start_date)
LEFT JOIN prices USING (block_number)
WHERE coalesce(max_rows, 1000) BETWEEN 10 AND 20000
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY block_number DESC) <= coalesce(max_rows, 1000)
