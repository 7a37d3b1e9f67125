-- Latest closed trade per model name and symbol.
SELECT model_name, symbol, id, close_time, avg_price_exit, net_profit FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name, symbol ORDER BY close_time DESC, id DESC) AS rn
    FROM ledger_trades WHERE close_time IS NOT NULL
) WHERE rn = 1
