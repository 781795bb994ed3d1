SELECT block_number, transaction_index, transaction_hash_hex, from_address_hex, to_address_hex,
       eth.shown AS value_eth, gas_used, success
FROM served_tx LEFT JOIN eth ON eth.wei = value_wei
WHERE block_number IN (SELECT number FROM terms WHERE page = 'block')
QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY transaction_index, transaction_hash) <= 100
