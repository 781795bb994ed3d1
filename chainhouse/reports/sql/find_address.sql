SELECT address_hex, count(*) AS tx_count, max(block_number) AS latest_block FROM ledger GROUP BY ALL
