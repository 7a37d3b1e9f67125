-- Per model name and symbol: trades, profit, notional, best move, longest hold.
SELECT model_name, symbol, COUNT(*) AS trades, SUM(net_profit) AS net_profit, SUM(qty * avg_price_exit) AS volume_usd,
       MAX(unit_percent) AS max_unit_percent, CAST(MAX(duration) // 1000 AS BIGINT) AS max_duration_sec,
       MIN(close_time) AS first_close, MAX(close_time) AS last_close
FROM ledger_trades GROUP BY model_name, symbol
