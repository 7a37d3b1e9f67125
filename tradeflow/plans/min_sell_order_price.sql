-- Least counted SELL price per ledger trade.
WITH order_rows AS (
    SELECT id, unnest(CAST(orders AS JSON[])) AS o FROM ledger_trades WHERE orders IS NOT NULL
),
sell_prices AS (
    SELECT id,
           CASE WHEN json_type(o, '$.price') = 'VARCHAR' AND regexp_full_match(o->>'$.price', '[0-9]*\.?[0-9]+')
                THEN CAST(o->>'$.price' AS DOUBLE)
                WHEN json_type(o, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(o->>'$.price' AS DOUBLE) >= 0
                THEN CAST(o->>'$.price' AS DOUBLE) END AS price
    FROM order_rows
    WHERE o->>'$.side' = 'SELL'
),
min_sell AS (
    SELECT id, MIN(price) AS min_sell_price FROM sell_prices GROUP BY id
)
SELECT l.id, ms.min_sell_price FROM ledger_trades l LEFT JOIN min_sell ms ON ms.id = l.id
