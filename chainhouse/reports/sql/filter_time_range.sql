SELECT request_id, block_timestamp, transaction_hash_hex, gas_price
FROM timeframes JOIN timed_tx ON block_timestamp BETWEEN start_ts AND end_ts
