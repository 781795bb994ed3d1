SELECT block_number, count(*) AS tx_count, count(gas_price) AS priced_tx,
       sum(gas_price)::DOUBLE / count(gas_price) / 1e9 AS avg_gas_price_gwei
FROM served_tx
GROUP BY ALL
