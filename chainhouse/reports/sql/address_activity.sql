SELECT address_hex,
       row_number() OVER (
           PARTITION BY address_hex ORDER BY (block_number, transaction_index, transaction_hash) DESC, direction
       )::INTEGER AS "position",
       block_number, transaction_index, transaction_hash_hex, direction, counterparty_hex,
       eth.shown AS value_eth, success, block_timestamp_cet
FROM ledger LEFT JOIN eth ON eth.wei = value_wei
WHERE address_hex IN (SELECT normalized FROM terms WHERE page = 'address' AND length(normalized) = 40)
QUALIFY "position" <= 100
