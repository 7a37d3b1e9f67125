-- Chord line one step high.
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
)
SELECT i.id, i.t, i.t * chord.k + chord.first_pnl AS cum_median_cum_pnl FROM indexed i CROSS JOIN chord
