SELECT transaction_hash_hex, from_address_hex, block_number,
       lag(nonce) OVER (
           PARTITION BY from_address ORDER BY block_number, transaction_index, transaction_hash
       ) AS previous_nonce,
       nonce,
       CASE sign(nonce - previous_nonce) WHEN 1 THEN 'gap' WHEN 0 THEN 'repeat' ELSE 'backwards' END AS issue,
       if(issue = 'gap', nonce - previous_nonce - 1, 0) AS skipped
FROM served_tx
WHERE nonce IS NOT NULL
QUALIFY nonce <> previous_nonce + 1
