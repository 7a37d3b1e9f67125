-- Scaled running profit per model name.
WITH selected AS (
    SELECT * FROM ledger_trades
    WHERE close_time > TIMESTAMP '2025-04-03 00:00:00'
      AND category_name IS NOT NULL
      AND category_name NOT IN ('ЗАКРЫТА РУКАМИ', 'БАГ')
)
SELECT model_name, id, close_time,
       ROW_NUMBER() OVER (PARTITION BY model_name ORDER BY close_time, id) AS t,
       SUM(net_profit * 10) OVER (PARTITION BY model_name ORDER BY close_time, id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pnl
FROM selected
