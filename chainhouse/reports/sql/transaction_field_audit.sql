WITH measured AS (
    SELECT *, octet_length(input) AS all_bytes,
           len(list_filter(regexp_extract_all(hex(input), '..'), lambda pair: pair = '00')) AS zero_bytes
    FROM exported_tx
),
checked AS (
    SELECT transaction_hash_hex,
           unnest([
               if(octet_length(transaction_hash) <> 32 OR octet_length(from_address) <> 20
                  OR octet_length(recipient) <> 20, 'bad_length', NULL),
               if(NOT regexp_full_match(value_text, '[0-9]+'), 'bad_value', NULL),
               if(regexp_full_match(value_text, '[0-9]{38,}'), 'oversized_value', NULL),
               if(gas_used > gas_limit, 'gas_over_limit', NULL),
               if(gas_price > max_fee_per_gas, 'price_over_cap', NULL),
               if(n_input_bytes <> all_bytes OR n_input_zero_bytes <> zero_bytes
                  OR n_input_nonzero_bytes <> all_bytes - zero_bytes, 'input_counts', NULL)
           ]) AS "rule",
           block_number
    FROM measured
)
SELECT * FROM checked WHERE "rule" IS NOT NULL
