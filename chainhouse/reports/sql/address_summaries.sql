SELECT address_hex, count(*) AS tx_count,
       max(block_number) AS latest_block, arg_max_null(block_timestamp, block_number) AS latest_block_timestamp,
       min(block_number) AS first_block, arg_min_null(block_timestamp, block_number) AS first_block_timestamp
FROM ledger
GROUP BY ALL
