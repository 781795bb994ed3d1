WITH hours AS (
    SELECT block_timestamp // 3600 * 3600 AS hour_ts, count(*) AS n,
           list(gas_price ORDER BY gas_price)[(count(*) + 1) // 2] AS "level"
    FROM timed_tx WHERE gas_price IS NOT NULL GROUP BY 1
),
spiking AS (
    SELECT h.*, h.hour_ts // 3600 - row_number() OVER (ORDER BY h.hour_ts) AS run
    FROM hours h JOIN hours earlier ON earlier.hour_ts BETWEEN h.hour_ts - 86400 AND h.hour_ts - 3600
    GROUP BY h.hour_ts, h.n, h."level"
    HAVING 2 * h."level"::HUGEINT * count(*) > 3 * sum(earlier."level")
)
SELECT min(hour_ts) AS start_ts, max(hour_ts) + 3600 AS end_ts,
       first(hour_ts ORDER BY "level" DESC, hour_ts) AS peak_ts, max("level") AS peak_wei,
       sum(n)::BIGINT AS priced_tx
FROM spiking
GROUP BY run
