WITH paid AS (
    SELECT unnest(range(block_number, block_number + 20)) AS block_number,
           greatest(gas_price - coalesce(base_fee_per_gas, 0), 0) AS tip
    FROM served_tx WHERE gas_price IS NOT NULL
),
windows AS (
    SELECT block_number, count(tip) AS n, list(tip ORDER BY tip) AS tips
    FROM served_blocks LEFT JOIN paid USING (block_number) GROUP BY ALL
)
SELECT block_number, n AS sample_size, tips[(25 * n + 99) // 100] AS slow_wei,
       tips[(50 * n + 99) // 100] AS standard_wei, tips[(90 * n + 99) // 100] AS fast_wei
FROM windows
