SELECT transaction_hash_hex, eth.figure AS value_eth
FROM exported_tx LEFT JOIN hex_amounts USING (transaction_hash) LEFT JOIN eth USING (wei)
