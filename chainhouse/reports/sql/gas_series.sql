SELECT block_timestamp // 900 * 900 AS bucket_ts,
       sum(gas_price)::DOUBLE / count(gas_price) / 1e9 AS avg_gas_price_gwei, count(*) AS tx_count,
       timezone('CET', to_timestamp(bucket_ts)) AS bucket_time
FROM timed_tx
GROUP BY bucket_ts
