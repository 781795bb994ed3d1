SELECT address_hex, transaction_hash_hex, block_number, transaction_index, direction, counterparty_hex,
       value_string, value_f64, success, block_timestamp, chain_id::BIGINT AS chain_id
FROM ledger
