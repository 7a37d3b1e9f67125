-- Count, deviation and percentiles of profit.
WITH selected AS (
    SELECT * FROM ledger_trades
    WHERE contains(model_name, '1232')
      AND close_time > TIMESTAMP '2025-04-03 00:00:00'
      AND category_name IS NOT NULL
      AND category_name NOT IN ('ЗАКРЫТА РУКАМИ', 'БАГ')
),
stats AS (
    SELECT COUNT(*) AS n, stddev_samp(net_profit) AS stddev,
           quantile_cont(net_profit, 0.5) AS median,
           quantile_cont(net_profit, 0.05) AS p05,
           quantile_cont(net_profit, 0.95) AS p95
    FROM selected
)
SELECT * FROM stats
