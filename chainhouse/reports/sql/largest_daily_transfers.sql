SELECT local_date,
       row_number() OVER (
           PARTITION BY local_date ORDER BY value_wei DESC, block_number, transaction_index, transaction_hash
       )::INTEGER AS "position",
       transaction_hash_hex, block_number, from_address_hex, to_address_hex, value_wei::DECIMAL(38, 0) AS value_wei
FROM timed_tx
WHERE success AND value_wei > 0
QUALIFY "position" <= 20
