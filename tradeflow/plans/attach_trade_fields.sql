-- Chart rows with the trade fields.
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
last_point AS (
    SELECT MAX(close_time) AS last_close_time, SUM(net_profit * 10) AS last_cum_pnl
    FROM selected HAVING COUNT(*) > 0
),
rate AS (
    SELECT COUNT(*) / NULLIF(date_diff('day', CAST(MIN(close_time) AS DATE), CAST(MAX(close_time) AS DATE)), 0) AS rate
    FROM selected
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
),
steps AS (
    SELECT l.last_close_time,
           COALESCE(GREATEST(1, CAST(round(CAST(r.rate AS DECIMAL(28, 10)) * 3) AS INTEGER)), 1) AS steps
    FROM last_point l CROSS JOIN rate r
),
grid AS (
    SELECT CAST(s.step AS INTEGER) AS step,
           st.last_close_time + to_microseconds(CAST(s.step * round(259200000000 / st.steps) AS BIGINT)) AS step_time
    FROM steps st, LATERAL (SELECT unnest(generate_series(1, st.steps)) AS step) s
),
last_chord AS (
    SELECT cum_median_cum_pnl AS last_chord FROM actual ORDER BY close_time DESC, id DESC LIMIT 1
),
fan AS (
    SELECT g.step_time AS close_time,
           l.last_cum_pnl + (g.step - 1) * stats.median * 10 AS cum_pnl,
           l.last_cum_pnl + (g.step - 1) * (stats.median + o.z01 * stats.stddev) * 10 AS cum_p01,
           l.last_cum_pnl + (g.step - 1) * (stats.median + o.z25 * stats.stddev) * 10 AS cum_p25,
           l.last_cum_pnl + (g.step - 1) * (stats.median + o.z75 * stats.stddev) * 10 AS cum_p75,
           l.last_cum_pnl + (g.step - 1) * (stats.median + o.z95 * stats.stddev) * 10 AS cum_p95,
           l.last_cum_pnl + (g.step - 1) * (stats.median + o.z05 * stats.stddev) * 10 AS cum_p05,
           l.last_cum_pnl + (g.step - 1) * (stats.median + o.z99 * stats.stddev) * 10 AS cum_p99,
           CAST(NULL AS DOUBLE) AS cum_regression,
           CAST(NULL AS DOUBLE) AS cum_median_regression,
           lc.last_chord + g.step * chord.k AS cum_median_cum_pnl,
           'predicted' AS label
    FROM grid g CROSS JOIN last_point l CROSS JOIN stats CROSS JOIN offsets o CROSS JOIN chord CROSS JOIN last_chord lc
),
with_fields AS (
    SELECT a.close_time, a.cum_pnl, a.cum_p01, a.cum_p25, a.cum_p75, a.cum_p95, a.cum_p05, a.cum_p99, a.cum_regression, a.cum_median_regression, a.cum_median_cum_pnl, a.label, s.id, s.symbol, s.model_name, s.open_time, s.duration, s.qty, s.avg_price_entry, s.avg_price_exit, s.net_profit, s.realized_pnl, s.commission, s.funding, s.unit_percent, s.trades_count, s.maximum_drawdown, s.profit_deposit, s.orders, s.percent, s.max_win_percent, s.max_loose_percent, s.peak_qty, s.volume, s.closed_value, s.open_qty, s.rounded_qty, s.category_name
    FROM actual a JOIN selected s ON s.id = a.id
    UNION ALL
    SELECT close_time, cum_pnl, cum_p01, cum_p25, cum_p75, cum_p95, cum_p05, cum_p99, cum_regression, cum_median_regression, cum_median_cum_pnl, label, NULL AS id, NULL AS symbol, NULL AS model_name, NULL AS open_time, NULL AS duration, NULL AS qty, NULL AS avg_price_entry, NULL AS avg_price_exit, NULL AS net_profit, NULL AS realized_pnl, NULL AS commission, NULL AS funding, NULL AS unit_percent, NULL AS trades_count, NULL AS maximum_drawdown, NULL AS profit_deposit, NULL AS orders, NULL AS percent, NULL AS max_win_percent, NULL AS max_loose_percent, NULL AS peak_qty, NULL AS volume, NULL AS closed_value, NULL AS open_qty, NULL AS rounded_qty, 'predict' AS category_name
    FROM fan
)
SELECT * FROM with_fields
