-- Per model code: spellings, trades, profit, first and last close.
SELECT m.model_code, COUNT(DISTINCT l.model_name) AS names, COUNT(*) AS trades, SUM(l.net_profit) AS net_profit,
       MIN(l.close_time) AS first_close, MAX(l.close_time) AS last_close
FROM ledger_trades l JOIN trade_models m ON m.model_name = l.model_name
GROUP BY m.model_code
