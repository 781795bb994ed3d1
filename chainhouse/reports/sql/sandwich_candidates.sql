WITH calls AS (SELECT * FROM served_tx WHERE success AND recipient IS NOT NULL AND octet_length(input) >= 4)
SELECT front.transaction_hash_hex AS front_hash_hex, victim.transaction_hash_hex AS victim_hash_hex,
       back.transaction_hash_hex AS back_hash_hex, victim.block_number, victim.transaction_index AS victim_index,
       front.from_address_hex AS actor_hex, victim.to_address_hex AS contract_hex
FROM calls victim
JOIN calls front USING (block_number, recipient)
JOIN calls back USING (block_number, recipient)
WHERE front.transaction_index = victim.transaction_index - 1
  AND back.transaction_index = victim.transaction_index + 1
  AND front.from_address = back.from_address
  AND front.from_address <> victim.from_address
