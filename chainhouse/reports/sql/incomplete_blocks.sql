SELECT block_number, count(transaction_hash) AS tx_count,
       greatest(max(transaction_index) + 1, 0)
           - count(DISTINCT transaction_index) FILTER (transaction_index >= 0) AS missing_positions,
       b.gas_used AS header_gas_used,
       coalesce(sum(t.gas_used), 0)::BIGINT AS tx_gas_used,
       count(transaction_hash) - count(t.gas_used) AS unknown_gas_tx
FROM served_blocks b LEFT JOIN served_tx t USING (block_number)
GROUP BY block_number, b.gas_used
HAVING missing_positions > 0 OR header_gas_used <> tx_gas_used
