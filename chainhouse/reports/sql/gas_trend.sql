SELECT request_id, bucket_s, bucket_ts, timezone('CET', to_timestamp(bucket_ts))::VARCHAR AS bucket_cet,
       avg_gas_price_gwei, tx_count
FROM trend
