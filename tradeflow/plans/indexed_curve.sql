-- Ordinal and running profit without marker rows.
WITH selected AS (
    SELECT * FROM ledger_trades
    WHERE contains(model_name, '1232')
      AND close_time > TIMESTAMP '2025-04-03 00:00:00'
      AND category_name IS NOT NULL
      AND category_name NOT IN ('ЗАКРЫТА РУКАМИ', 'БАГ')
),
indexed AS (
    SELECT id, close_time,
           ROW_NUMBER() OVER (ORDER BY close_time, id) AS t,
           SUM(net_profit * 10) OVER (ORDER BY close_time, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pnl
    FROM selected
    WHERE category_name <> 'predict'
)
SELECT id, close_time, t, cum_pnl FROM indexed
