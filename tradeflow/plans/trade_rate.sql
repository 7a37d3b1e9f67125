-- Trades per calendar day.
WITH selected AS (
    SELECT * FROM ledger_trades
    WHERE contains(model_name, '1232')
      AND close_time > TIMESTAMP '2025-04-03 00:00:00'
      AND category_name IS NOT NULL
      AND category_name NOT IN ('ЗАКРЫТА РУКАМИ', 'БАГ')
),
rate AS (
    SELECT COUNT(*) / NULLIF(date_diff('day', CAST(MIN(close_time) AS DATE), CAST(MAX(close_time) AS DATE)), 0) AS rate
    FROM selected
)
SELECT CAST(rate AS DOUBLE) AS rate FROM rate
