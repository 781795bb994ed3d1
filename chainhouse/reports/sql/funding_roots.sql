WITH RECURSIVE funders AS (
    SELECT address_hex, arg_min_null(funder_hex, place) AS funder_hex
    FROM (
        SELECT payee AS address_hex, payer AS funder_hex, place FROM payments
        UNION ALL SELECT payer, NULL, place FROM payments
    )
    GROUP BY address_hex
),
descent AS (
    SELECT *, address_hex AS root_hex, 0 AS "depth" FROM funders WHERE funder_hex IS NULL
    UNION ALL
    SELECT funders.*, root_hex, "depth" + 1 FROM funders JOIN descent ON funders.funder_hex = descent.address_hex
)
SELECT *, count(*) OVER (PARTITION BY root_hex) AS family_size FROM descent
