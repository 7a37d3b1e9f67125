-- Trades whose orders cannot give a price, with the reason.
WITH order_rows AS (
    SELECT id, unnest(generate_series(1, CAST(json_array_length(orders) AS BIGINT))) AS position,
           unnest(CAST(orders AS JSON[])) AS o
    FROM ledger_trades WHERE orders IS NOT NULL
),
bad AS (
    SELECT DISTINCT id FROM order_rows
    WHERE json_type(o, '$.price') IS NULL OR json_type(o, '$.price') = 'NULL' OR (CASE WHEN json_type(o, '$.price') = 'VARCHAR' AND regexp_full_match(o->>'$.price', '[0-9]*\.?[0-9]+') THEN CAST(o->>'$.price' AS DOUBLE) WHEN json_type(o, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(o->>'$.price' AS DOUBLE) >= 0 THEN CAST(o->>'$.price' AS DOUBLE) END) IS NULL
)
SELECT id, model_name, reason FROM (
    SELECT l.id, l.model_name,
           CASE WHEN l.orders IS NULL THEN 'missing'
                WHEN json_array_length(l.orders) = 0 THEN 'empty'
                WHEN b.id IS NOT NULL THEN 'bad_price' END AS reason
    FROM ledger_trades l LEFT JOIN bad b ON b.id = l.id
) WHERE reason IS NOT NULL
