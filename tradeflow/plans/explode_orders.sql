-- One row per order of each trade.
WITH order_rows AS (
    SELECT id, unnest(generate_series(1, CAST(json_array_length(orders) AS BIGINT))) AS position,
           unnest(CAST(orders AS JSON[])) AS o
    FROM ledger_trades WHERE orders IS NOT NULL
)
SELECT id, CAST(position AS INTEGER) AS position, o->>'$.side' AS side,
       CASE WHEN json_type(o, '$.price') = 'VARCHAR' AND regexp_full_match(o->>'$.price', '[0-9]*\.?[0-9]+') THEN CAST(o->>'$.price' AS DOUBLE) WHEN json_type(o, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(o->>'$.price' AS DOUBLE) >= 0 THEN CAST(o->>'$.price' AS DOUBLE) END AS price,
       CASE WHEN json_type(o, '$.qty') = 'VARCHAR' AND regexp_full_match(o->>'$.qty', '[0-9]*\.?[0-9]+') THEN CAST(o->>'$.qty' AS DOUBLE) WHEN json_type(o, '$.qty') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(o->>'$.qty' AS DOUBLE) >= 0 THEN CAST(o->>'$.qty' AS DOUBLE) END AS qty,
       epoch_ms(CAST(o->>'$.ts' AS BIGINT)) AS order_time
FROM order_rows
