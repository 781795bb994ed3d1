SELECT transaction_hash_hex, value_wei::DECIMAL(38, 0) AS value_wei, eth.shown AS value_eth
FROM exported_tx LEFT JOIN eth ON eth.wei = value_wei
