WITH gaps AS (
    SELECT block_number + 1 AS gap_start, lead(block_number) OVER (ORDER BY block_number) - 1 AS gap_end
    FROM exported_blocks
    QUALIFY gap_end >= gap_start
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_blocks, count(transaction_hash) AS waiting_tx
FROM gaps LEFT JOIN exported_tx ON block_number BETWEEN gap_start AND gap_end
GROUP BY ALL
