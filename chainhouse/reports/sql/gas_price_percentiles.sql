WITH hours AS (
    SELECT block_timestamp // 3600 * 3600 AS hour_ts, count(*) AS n, list(gas_price ORDER BY gas_price) AS prices
    FROM timed_tx WHERE gas_price IS NOT NULL GROUP BY ALL
)
SELECT hour_ts, n AS priced_tx, prices[1] AS min_wei,
       prices[(10 * n + 99) // 100] AS p10_wei, prices[(50 * n + 99) // 100] AS p50_wei,
       prices[(90 * n + 99) // 100] AS p90_wei, prices[(99 * n + 99) // 100] AS p99_wei, prices[n] AS max_wei
FROM hours
