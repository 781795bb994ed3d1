-- The served chain and the display forms of its values, shared by all definitions.
WITH
exported_blocks AS (
    SELECT *,
           lower(hex(block_hash)) AS block_hash_hex,
           lower(hex(author)) AS author_hex,
           timezone('CET', to_timestamp("timestamp")) AS local_time,
           local_time::DATE AS local_date,
           local_time::VARCHAR || if(epoch(local_time) - "timestamp" = 7200, ' CEST', ' CET') AS timestamp_cet
    FROM (SELECT DISTINCT * REPLACE (chain_id::BIGINT AS chain_id) FROM source_blocks)
),
exported_tx AS (
    SELECT *,
           nullif(to_address, ''::BLOB) AS recipient,
           lower(hex(transaction_hash)) AS transaction_hash_hex,
           lower(hex(from_address)) AS from_address_hex,
           lower(hex(recipient)) AS to_address_hex,
           regexp_replace(value_string, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS value_text,
           CASE WHEN regexp_full_match(value_text, '[0-9]{1,37}') THEN value_text::HUGEINT END AS value_wei,
           gas_price::HUGEINT * gas_used AS fee_wei
    FROM (SELECT DISTINCT * FROM source_transactions)
),
served_blocks AS (SELECT * FROM exported_blocks WHERE block_number > 0),
served_tx AS (
    SELECT t.*, b."timestamp" AS block_timestamp, b.timestamp_cet AS block_timestamp_cet,
           b.local_time, b.local_date, b.base_fee_per_gas
    FROM exported_tx t JOIN served_blocks b USING (block_number)
),
timed_tx AS (SELECT * FROM served_tx WHERE block_timestamp IS NOT NULL),
ledger AS (
    SELECT from_address_hex AS address_hex, 0::SMALLINT AS direction, to_address_hex AS counterparty_hex, *
    FROM served_tx
    UNION ALL
    SELECT to_address_hex, 1::SMALLINT, from_address_hex, * FROM served_tx WHERE recipient IS NOT NULL
),
payments AS (
    SELECT from_address_hex AS payer, to_address_hex AS payee,
           block_number, transaction_index, transaction_hash_hex,
           row_number() OVER (ORDER BY block_number, transaction_index, transaction_hash) AS place
    FROM served_tx
    WHERE success AND recipient <> from_address AND value_wei > 0
),
load_state AS (
    SELECT coalesce(max(last_ingested_block), 0) AS "checkpoint",
           (SELECT coalesce(max(block_number), 0) FROM source_blocks) AS head
    FROM ingestion_meta WHERE pipeline_name = 'serving_tables_v1'
),
late_headers AS (
    SELECT * FROM late_blocks WHERE block_number > 0
    QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY late_blocks) = 1
),
late_tx AS (
    SELECT t.* REPLACE (nullif(t.to_address, ''::BLOB) AS to_address),
           if(l.block_number IS NULL, b."timestamp", l."timestamp") AS block_timestamp
    FROM late_transactions t
    LEFT JOIN late_headers l ON l.block_number = t.block_number
    LEFT JOIN served_blocks b ON b.block_number = t.block_number
    WHERE coalesce(l.block_number, b.block_number) IS NOT NULL
),
terms AS (
    SELECT *,
           regexp_replace(
               lower(regexp_replace(term, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')), '^0x', ''
           ) AS normalized,
           coalesce(regexp_full_match(normalized, '[0-9a-f]+'), false) AS is_hex,
           CASE WHEN regexp_full_match(term, '[0-9]+') THEN 'block'
                WHEN length(normalized) = 64 THEN 'transaction'
                WHEN length(normalized) = 40 THEN 'address'
                ELSE 'unsupported' END AS kind,
           CASE WHEN kind = 'block' THEN try_cast(term AS BIGINT) END AS number
    FROM search_terms
),
timeframes AS (
    SELECT request_id,
           epoch_us(if(timeframe = 'Custom', custom_end, asked_at)) // 1000000 AS end_ts,
           CASE coalesce(timeframe, 'Last 24 hours')
               WHEN 'Last 1 hour' THEN end_ts - 3600
               WHEN 'Last 6 hours' THEN end_ts - 21600
               WHEN 'Last 24 hours' THEN end_ts - 86400
               WHEN 'Last 7 days' THEN end_ts - 604800
               WHEN 'Last 30 days' THEN end_ts - 2592000
               WHEN 'Custom' THEN if(custom_end > custom_start, epoch_us(custom_start) // 1000000, NULL)
           END AS start_ts,
           end_ts - start_ts AS span,
           CASE WHEN span <= 21600 THEN 60 WHEN span <= 86400 THEN 300 WHEN span <= 604800 THEN 900
                WHEN span <= 2592000 THEN 3600 ELSE 10800 END::BIGINT AS bucket_s
    FROM gas_requests
    WHERE span IS NOT NULL
),
trend AS (
    SELECT request_id, bucket_s, block_timestamp // bucket_s * bucket_s AS bucket_ts,
           sum(gas_price)::DOUBLE / count(gas_price) / 1e9 AS avg_gas_price_gwei, count(*) AS tx_count
    FROM timeframes JOIN timed_tx ON block_timestamp BETWEEN start_ts AND end_ts
    GROUP BY ALL
),
hex_amounts AS (
    SELECT transaction_hash,
           ('0x' || digits[1:16])::UBIGINT::HUGEINT * 18446744073709551616 + ('0x' || digits[17:32])::UBIGINT AS wei
    FROM (
        SELECT transaction_hash,
               regexp_extract(
                   lower(value_binary_hex), '^[\t-\r\x{85}\pZ]*(?:0x)?0*([0-9a-f]{1,32})[\t-\r\x{85}\pZ]*$', 1
               ) AS significant,
               lpad(significant, 32, '0') AS digits
        FROM exported_tx
    )
    -- The bound is 10^37.
    WHERE significant <> '' AND digits < '0785ee10d5da46d900f436a000000000'
),
figures AS (
    SELECT unit, wei,
           wei // step + if((wei % step * 2, wei // step % 2) > (step, 0), 1, 0) AS steps,
           format('{:,}', steps // steps_per_unit)
               || rtrim(rtrim('.' || substr((steps % steps_per_unit + steps_per_unit)::VARCHAR, 2), '0'), '.') AS figure
    FROM (
        SELECT 'ETH' AS unit, 10000000000 AS step, 100000000 AS steps_per_unit, wei
        FROM (SELECT unnest([value_wei, fee_wei]) AS wei FROM exported_tx UNION SELECT wei FROM hex_amounts)
        UNION
        SELECT 'Gwei', 100000, 10000, unnest([gas_price, max_priority_fee_per_gas, max_fee_per_gas])
        FROM exported_tx
    )
),
eth AS (SELECT wei, figure, figure || ' ETH' AS shown FROM figures WHERE unit = 'ETH'),
gwei AS (SELECT wei, figure || ' Gwei' AS shown FROM figures WHERE unit = 'Gwei')
