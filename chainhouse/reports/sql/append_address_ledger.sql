WITH offered AS (
    SELECT lower(hex(if(direction = 0, from_address, to_address))) AS address_hex,
           lower(hex(transaction_hash)) AS transaction_hash_hex, block_number, transaction_index, direction,
           lower(hex(if(direction = 0, to_address, from_address))) AS counterparty_hex,
           value_string, value_f64, success, block_timestamp, chain_id
    FROM (SELECT *, unnest(if(to_address IS NULL, [0], [0, 1]))::SMALLINT AS direction FROM late_tx)
)
SELECT address_hex, transaction_hash_hex, block_number, transaction_index, direction, counterparty_hex,
       value_string, value_f64, success, block_timestamp, chain_id
FROM ledger
UNION ALL
SELECT *
FROM offered ANTI JOIN ledger USING (address_hex, transaction_hash_hex, block_number, transaction_index, direction)
QUALIFY row_number() OVER (
    PARTITION BY address_hex, transaction_hash_hex, block_number, transaction_index, direction ORDER BY offered
) = 1
