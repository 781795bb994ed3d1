WITH recipients AS (
    SELECT local_date, to_address_hex, count(*) AS tx_count, sum(gas_used)::BIGINT AS gas,
           coalesce(sum(fee_wei), 0)::DECIMAL(38, 0) AS fees_wei
    FROM timed_tx WHERE recipient IS NOT NULL AND gas_used > 0 GROUP BY ALL
)
SELECT local_date,
       row_number() OVER (PARTITION BY local_date ORDER BY gas DESC, to_address_hex)::INTEGER AS "position",
       to_address_hex, tx_count, gas AS gas_used, gas / sum(gas) OVER (PARTITION BY local_date) AS gas_share,
       fees_wei
FROM recipients
QUALIFY "position" <= 20
