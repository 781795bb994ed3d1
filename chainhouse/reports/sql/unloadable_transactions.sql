SELECT transaction_hash_hex, block_number, transaction_index,
       CASE WHEN block_number <= 0 THEN 'before_first_block'
            WHEN block_number > (SELECT head FROM load_state) THEN 'above_head'
            ELSE 'missing_block' END AS reason
FROM exported_tx ANTI JOIN served_blocks USING (block_number)
