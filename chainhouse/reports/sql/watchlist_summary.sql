SELECT address_hex, count(*) AS tx_count,
       max(block_number) AS latest_block,
       arg_max_null(block_timestamp_cet, block_number) AS latest_block_timestamp_cet,
       min(block_number) AS first_block,
       arg_min_null(block_timestamp_cet, block_number) AS first_block_timestamp_cet
FROM ledger
WHERE address_hex IN (SELECT lower(hex(address)) FROM watchlist)
GROUP BY ALL
