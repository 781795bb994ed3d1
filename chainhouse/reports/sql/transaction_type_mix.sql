SELECT local_date, coalesce(transaction_type, -1)::BIGINT AS transaction_type, count(*) AS tx_count,
       tx_count / sum(tx_count) OVER (PARTITION BY local_date) AS "share",
       sum(gas_price)::DOUBLE / count(gas_price) / 1e9 AS avg_gas_price_gwei,
       coalesce(sum(n_input_bytes), 0)::BIGINT AS input_bytes,
       avg(gas_used / gas_limit) FILTER (gas_limit > 0) AS avg_limit_use
FROM timed_tx
GROUP BY 1, 2
