SELECT transaction_hash_hex, fee_wei::DECIMAL(38, 0) AS fee_wei, eth.shown AS transaction_fee_eth,
       gwei.shown AS gas_price_gwei
FROM exported_tx LEFT JOIN eth ON eth.wei = fee_wei LEFT JOIN gwei ON gwei.wei = gas_price
