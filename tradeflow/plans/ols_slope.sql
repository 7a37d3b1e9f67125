-- Least-squares slope of the indexed curve.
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
),
ols AS (
    SELECT CASE WHEN COUNT(*) >= 2 AND COUNT(cum_pnl) > 0 THEN
             (COUNT(*) * SUM(CAST(t AS DOUBLE) * COALESCE(cum_pnl, 0)) - SUM(CAST(t AS DOUBLE)) * SUM(COALESCE(cum_pnl, 0)))
             / NULLIF(COUNT(*) * SUM(CAST(t AS DOUBLE) * t) - SUM(CAST(t AS DOUBLE)) * SUM(CAST(t AS DOUBLE)), 0)
           END AS b
    FROM indexed
)
SELECT b FROM ols
