SELECT address_hex, count(*) AS tx_count, min(block_number) AS first_block, max(block_number) AS latest_block,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END
           AS merge_action
FROM (SELECT *, block_number > (SELECT "checkpoint" FROM load_state) AS is_new FROM ledger)
GROUP BY address_hex
