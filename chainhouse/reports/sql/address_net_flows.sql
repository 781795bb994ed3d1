SELECT address_hex,
       coalesce(sum(value_wei) FILTER (success AND direction = 1), 0)::DECIMAL(38, 0) AS received_wei,
       coalesce(sum(value_wei) FILTER (success AND direction = 0), 0)::DECIMAL(38, 0) AS sent_wei,
       coalesce(sum(fee_wei) FILTER (direction = 0), 0)::DECIMAL(38, 0) AS fees_wei,
       received_wei - sent_wei - fees_wei AS net_wei,
       rank() OVER (ORDER BY net_wei DESC) AS net_rank
FROM ledger
GROUP BY address_hex
