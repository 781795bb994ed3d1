SELECT row_number() OVER (ORDER BY block_number DESC)::INTEGER AS "position",
       block_number, timestamp_cet, block_hash_hex, gas_used
FROM served_blocks
QUALIFY "position" <= 20
