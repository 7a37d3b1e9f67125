-- Latest close and scaled total profit.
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
)
SELECT * FROM last_point
