-- Real chart rows.
WITH selected AS (
    SELECT * FROM ledger_trades
    WHERE contains(model_name, '1232')
      AND close_time > TIMESTAMP '2025-04-03 00:00:00'
      AND category_name IS NOT NULL
      AND category_name NOT IN ('ЗАКРЫТА РУКАМИ', 'БАГ')
),
curve AS (
    SELECT id, close_time, net_profit, category_name,
           SUM(net_profit * 10) OVER (ORDER BY close_time, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pnl
    FROM selected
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
),
endpoints AS (
    SELECT MIN(t) AS min_t, MAX(t) AS max_t,
           arg_min(cum_pnl, t) AS first_pnl_any, arg_max(cum_pnl, t) AS last_pnl_any,
           quantile_cont(cum_pnl, 0.5) AS median_cum
    FROM indexed
),
ends AS (
    SELECT e.min_t, e.max_t,
           (SELECT cum_pnl FROM indexed WHERE t = e.min_t) AS first_pnl,
           (SELECT cum_pnl FROM indexed WHERE t = e.max_t) AS last_pnl,
           e.median_cum
    FROM endpoints e
),
chord AS (
    SELECT (last_pnl - first_pnl) / NULLIF(CAST(max_t - min_t AS DOUBLE), 0) AS k, first_pnl FROM ends
),
ols AS (
    SELECT CASE WHEN COUNT(*) >= 2 AND COUNT(cum_pnl) > 0 THEN
             (COUNT(*) * SUM(CAST(t AS DOUBLE) * COALESCE(cum_pnl, 0)) - SUM(CAST(t AS DOUBLE)) * SUM(COALESCE(cum_pnl, 0)))
             / NULLIF(COUNT(*) * SUM(CAST(t AS DOUBLE) * t) - SUM(CAST(t AS DOUBLE)) * SUM(CAST(t AS DOUBLE)), 0)
           END AS b
    FROM indexed
),
actual AS (
    SELECT c.id, c.close_time, c.cum_pnl,
           CAST(NULL AS DOUBLE) AS cum_p01, CAST(NULL AS DOUBLE) AS cum_p25, CAST(NULL AS DOUBLE) AS cum_p75,
           CAST(NULL AS DOUBLE) AS cum_p95, CAST(NULL AS DOUBLE) AS cum_p05, CAST(NULL AS DOUBLE) AS cum_p99,
           i.t * ols.b AS cum_regression,
           i.t * stats.median * 10 AS cum_median_regression,
           i.t * chord.k + chord.first_pnl AS cum_median_cum_pnl,
           'real' AS label
    FROM curve c
    LEFT JOIN indexed i ON i.id = c.id
    CROSS JOIN ols CROSS JOIN stats CROSS JOIN chord
)
SELECT * FROM actual
