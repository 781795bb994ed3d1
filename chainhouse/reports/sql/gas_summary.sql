SELECT request_id, bucket_s, count(bucket_ts) AS points,
       arg_max_null(avg_gas_price_gwei, bucket_ts) AS latest_gwei,
       min(avg_gas_price_gwei) AS min_gwei, max(avg_gas_price_gwei) AS max_gwei
FROM timeframes LEFT JOIN trend USING (request_id, bucket_s)
GROUP BY ALL
