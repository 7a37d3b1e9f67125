-- Model 1232's trades closed after 2025-04-03, categorised and not excluded.
WITH selected AS (
    SELECT * FROM ledger_trades
    WHERE contains(model_name, '1232')
      AND close_time > TIMESTAMP '2025-04-03 00:00:00'
      AND category_name IS NOT NULL
      AND category_name NOT IN ('ЗАКРЫТА РУКАМИ', 'БАГ')
)
SELECT * FROM selected
