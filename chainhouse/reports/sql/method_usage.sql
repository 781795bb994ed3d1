SELECT to_address_hex, lower(hex(input[1:4])) AS selector_hex, count(*) AS calls,
       count(DISTINCT from_address) AS senders, count(*) FILTER (NOT success) AS failed_calls,
       sum(gas_used)::DOUBLE / count(gas_used) AS avg_gas_used,
       min(block_number) AS first_block, max(block_number) AS latest_block
FROM served_tx
WHERE recipient IS NOT NULL AND octet_length(input) >= 4
GROUP BY ALL
