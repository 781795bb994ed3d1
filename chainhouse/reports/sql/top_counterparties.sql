SELECT address_hex,
       row_number() OVER (PARTITION BY address_hex ORDER BY count(*) DESC, counterparty_hex)::INTEGER AS "position",
       counterparty_hex, count(*) FILTER (direction = 0) AS sent_count,
       count(*) FILTER (direction = 1) AS received_count, max(block_number) AS latest_block
FROM ledger
WHERE counterparty_hex <> address_hex
GROUP BY address_hex, counterparty_hex
QUALIFY "position" <= 10
