SELECT block_number, author_hex, count(fee_wei) AS paying_tx,
       coalesce(sum(fee_wei), 0)::DECIMAL(38, 0) AS fees_wei,
       coalesce(
           sum(t.gas_used::HUGEINT * least(gas_price, coalesce(b.base_fee_per_gas, 0))), 0
       )::DECIMAL(38, 0) AS burned_wei,
       fees_wei - burned_wei AS tips_wei,
       fees_wei::VARCHAR::DOUBLE / nullif(sum(t.gas_used), 0) / 1e9 AS weighted_gas_price_gwei
FROM served_blocks b LEFT JOIN (FROM served_tx WHERE fee_wei IS NOT NULL) t USING (block_number)
GROUP BY block_number, author_hex
