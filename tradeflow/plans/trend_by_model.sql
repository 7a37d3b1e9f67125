-- Per model name: trade rate, chord slope and least-squares slope.
WITH selected AS (
    SELECT * FROM ledger_trades
    WHERE close_time > TIMESTAMP '2025-04-03 00:00:00'
      AND category_name IS NOT NULL
      AND category_name NOT IN ('ЗАКРЫТА РУКАМИ', 'БАГ')
),
rates AS (
    SELECT model_name,
           COUNT(*) / NULLIF(date_diff('day', CAST(MIN(close_time) AS DATE), CAST(MAX(close_time) AS DATE)), 0) AS rate
    FROM selected GROUP BY model_name
),
curve AS (
    SELECT model_name,
           ROW_NUMBER() OVER (PARTITION BY model_name ORDER BY close_time, id) AS t,
           COALESCE(SUM(net_profit * 10) OVER (PARTITION BY model_name ORDER BY close_time, id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS y
    FROM selected WHERE category_name <> 'predict'
),
fit AS (
    SELECT model_name, COUNT(*) AS n, arg_min(y, t) AS y1, arg_max(y, t) AS yn,
           (COUNT(*) * SUM(CAST(t AS DOUBLE) * y) - SUM(CAST(t AS DOUBLE)) * SUM(y))
           / NULLIF(COUNT(*) * SUM(CAST(t AS DOUBLE) * t) - SUM(CAST(t AS DOUBLE)) * SUM(CAST(t AS DOUBLE)), 0) AS b
    FROM curve GROUP BY model_name
)
SELECT r.model_name, CAST(r.rate AS DOUBLE) AS rate,
       CASE WHEN f.n >= 2 THEN (f.yn - f.y1) / (f.n - 1) END AS k,
       CASE WHEN f.n >= 2 THEN f.b END AS b
FROM rates r LEFT JOIN fit f ON f.model_name IS NOT DISTINCT FROM r.model_name
