-- Ordinal times the median profit, scaled.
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
stats AS (
    SELECT COUNT(*) AS n, stddev_samp(net_profit) AS stddev,
           quantile_cont(net_profit, 0.5) AS median,
           quantile_cont(net_profit, 0.05) AS p05,
           quantile_cont(net_profit, 0.95) AS p95
    FROM selected
)
SELECT i.id, i.t, i.t * stats.median * 10 AS cum_median_regression FROM indexed i CROSS JOIN stats
