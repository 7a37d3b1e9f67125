-- The 300 latest-closed trades of every model name.
SELECT model_name, rank, id, symbol, close_time, net_profit FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name ORDER BY close_time DESC, id DESC) AS rank
    FROM ledger_trades WHERE close_time IS NOT NULL
) WHERE rank <= 300
