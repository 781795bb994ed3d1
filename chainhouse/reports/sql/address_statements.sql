WITH deltas AS (
    SELECT *, if(success, coalesce(value_wei, 0), 0) AS moved,
           if(direction = 1, moved, -moved - coalesce(fee_wei, 0)) AS delta
    FROM ledger
)
SELECT address_hex, row_number() OVER history AS entry_number, block_number, transaction_hash_hex, direction,
       delta::DECIMAL(38, 0) AS delta_wei, try_cast(sum(delta) OVER history AS DECIMAL(38, 0)) AS running_wei
FROM deltas
WINDOW history AS (PARTITION BY address_hex ORDER BY block_number, transaction_index, transaction_hash, direction)
