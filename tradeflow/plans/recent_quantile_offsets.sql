-- Standardised quantile offsets of the latest 300 trades.
WITH selected AS (
    SELECT * FROM ledger_trades
    WHERE contains(model_name, '1232')
      AND close_time > TIMESTAMP '2025-04-03 00:00:00'
      AND category_name IS NOT NULL
      AND category_name NOT IN ('ЗАКРЫТА РУКАМИ', 'БАГ')
),
recent AS (
    SELECT net_profit FROM selected ORDER BY close_time DESC, id DESC LIMIT 300
),
recent_stats AS (
    SELECT quantile_cont(net_profit, 0.5) AS m, NULLIF(stddev_samp(net_profit), 0) AS s,
           quantile_cont(net_profit, 0.01) AS q01, quantile_cont(net_profit, 0.05) AS q05,
           quantile_cont(net_profit, 0.25) AS q25, quantile_cont(net_profit, 0.75) AS q75,
           quantile_cont(net_profit, 0.95) AS q95, quantile_cont(net_profit, 0.99) AS q99
    FROM recent
),
offsets AS (
    SELECT (q01 - m) / s AS z01, (q05 - m) / s AS z05, (q25 - m) / s AS z25,
           (q75 - m) / s AS z75, (q95 - m) / s AS z95, (q99 - m) / s AS z99
    FROM recent_stats
)
SELECT * FROM offsets
