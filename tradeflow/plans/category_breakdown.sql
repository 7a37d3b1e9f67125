-- Per model name and category: trades, total and mean profit.
SELECT model_name, category_name, COUNT(*) AS trades, SUM(net_profit) AS net_profit, AVG(net_profit) AS mean_profit
FROM ledger_trades GROUP BY model_name, category_name
