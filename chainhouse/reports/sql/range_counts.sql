WITH starts AS (SELECT unnest(range("checkpoint" + 1, head + 1, 50000)) AS range_start, head FROM load_state),
offered AS (
    SELECT block_number, 'block' AS kind, NULL AS to_address FROM source_blocks
    UNION ALL
    SELECT block_number, 'tx', to_address FROM source_transactions SEMI JOIN source_blocks USING (block_number)
)
SELECT range_start, least(range_start + 49999, head) AS range_end,
       count(*) FILTER (kind = 'block') AS block_rows,
       count(*) FILTER (kind = 'tx') AS tx_rows,
       tx_rows + count(*) FILTER (octet_length(to_address) > 0) AS ledger_rows
FROM starts LEFT JOIN offered ON block_number BETWEEN range_start AND range_start + 49999
GROUP BY range_start, head
