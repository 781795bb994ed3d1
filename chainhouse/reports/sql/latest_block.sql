SELECT (SELECT coalesce(max(block_number), 0) FROM (FROM source_blocks UNION ALL FROM late_blocks)) AS source_head,
       (SELECT max(block_number) FROM served_blocks) AS serving_head,
       "checkpoint",
       greatest(head, (SELECT max(block_number) FROM late_blocks), "checkpoint") - "checkpoint" AS blocks_behind
FROM load_state
