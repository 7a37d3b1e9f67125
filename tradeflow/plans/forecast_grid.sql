-- Forecast step times.
WITH selected AS (
    SELECT * FROM ledger_trades
    WHERE contains(model_name, '1232')
      AND close_time > TIMESTAMP '2025-04-03 00:00:00'
      AND category_name IS NOT NULL
      AND category_name NOT IN ('ЗАКРЫТА РУКАМИ', 'БАГ')
),
last_point AS (
    SELECT MAX(close_time) AS last_close_time, SUM(net_profit * 10) AS last_cum_pnl
    FROM selected HAVING COUNT(*) > 0
),
rate AS (
    SELECT COUNT(*) / NULLIF(date_diff('day', CAST(MIN(close_time) AS DATE), CAST(MAX(close_time) AS DATE)), 0) AS rate
    FROM selected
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
)
SELECT step, step_time FROM grid
