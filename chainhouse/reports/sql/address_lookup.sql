WITH addresses AS (
    SELECT address_hex, count(*) AS tx_count,
           max(block_number) AS latest_block,
           arg_max_null(block_timestamp_cet, block_number) AS latest_block_timestamp_cet,
           min(block_number) AS first_block,
           arg_min_null(block_timestamp_cet, block_number) AS first_block_timestamp_cet
    FROM ledger WHERE length(address_hex) = 40 GROUP BY ALL
)
SELECT term_id,
       CASE WHEN length(normalized) IS DISTINCT FROM 40 THEN 'bad_length'
            WHEN NOT is_hex THEN 'not_hex'
            WHEN address_hex IS NULL THEN 'not_found'
            ELSE 'found' END AS status,
       addresses.*
FROM terms LEFT JOIN addresses ON address_hex = normalized
WHERE page = 'address'
