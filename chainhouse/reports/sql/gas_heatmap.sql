SELECT isodow(local_time)::INTEGER AS weekday, hour(local_time)::INTEGER AS local_hour, count(*) AS tx_count,
       sum(gas_price)::DOUBLE / count(gas_price) / 1e9 AS avg_gas_price_gwei,
       list(gas_price ORDER BY gas_price NULLS LAST)[(count(gas_price) + 1) // 2] / 1e9 AS median_gas_price_gwei
FROM timed_tx
GROUP BY 1, 2
