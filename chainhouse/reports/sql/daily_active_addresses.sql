WITH active AS (
    SELECT *, min(local_date) OVER (PARTITION BY address_hex) AS first_date FROM ledger WHERE local_date IS NOT NULL
)
SELECT local_date,
       count(DISTINCT address_hex) FILTER (direction = 0) AS senders,
       count(DISTINCT address_hex) FILTER (direction = 1) AS recipients,
       count(DISTINCT address_hex) AS active_addresses,
       count(DISTINCT address_hex) FILTER (local_date = first_date) AS new_addresses,
       (sum(new_addresses) OVER (ORDER BY local_date))::BIGINT AS total_addresses
FROM active
GROUP BY local_date
