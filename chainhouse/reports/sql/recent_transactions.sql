SELECT row_number() OVER (ORDER BY (block_number, transaction_index, transaction_hash) DESC)::INTEGER AS "position",
       transaction_hash_hex, block_number, transaction_index, from_address_hex, to_address_hex,
       eth.shown AS value_eth, block_timestamp_cet
FROM served_tx LEFT JOIN eth ON eth.wei = value_wei
QUALIFY "position" <= 20
