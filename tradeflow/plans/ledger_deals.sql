-- Model 1233's trades on the screener clock.
WITH trades AS (
    SELECT id, symbol, open_time + INTERVAL 3 HOUR AS open_msk, close_time + INTERVAL 3 HOUR AS close_msk,
           avg_price_entry, orders
    FROM ledger_trades
    WHERE contains(model_name, '1233') AND open_time IS NOT NULL AND close_time IS NOT NULL
)
SELECT * FROM trades
