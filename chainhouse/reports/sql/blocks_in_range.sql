SELECT block_number, "timestamp", b.gas_used, b.base_fee_per_gas, b.chain_id, block_hash_hex, author_hex,
       sum(gas_price)::DOUBLE / count(gas_price) / 1e9 AS avg_gas_price_gwei
FROM served_blocks b LEFT JOIN served_tx USING (block_number)
GROUP BY ALL
ORDER BY block_number DESC
LIMIT 1000
