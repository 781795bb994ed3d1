SELECT transaction_hash_hex, price.shown AS gas_price_gwei, tip_cap.shown AS max_priority_fee_per_gas_gwei,
       cap.shown AS max_fee_per_gas_gwei
FROM served_tx
LEFT JOIN gwei price ON price.wei = gas_price
LEFT JOIN gwei tip_cap ON tip_cap.wei = max_priority_fee_per_gas
LEFT JOIN gwei cap ON cap.wei = max_fee_per_gas
