SELECT bucket_s, block_timestamp // bucket_s * bucket_s AS bucket_ts,
       sum(gas_price)::DOUBLE / count(gas_price) / 1e9 AS avg_gas_price_gwei,
       count(*) AS tx_count, count(gas_price) AS priced_tx
FROM (SELECT *, unnest([60, 300, 900, 3600, 10800])::BIGINT AS bucket_s FROM timed_tx)
GROUP BY ALL
