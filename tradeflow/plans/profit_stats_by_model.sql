-- Per model name: count, deviation, exact median and 5th/95th percentiles of profit.
SELECT model_name, COUNT(*) AS n, stddev_samp(net_profit) AS stddev,
       quantile_cont(net_profit, 0.5) AS median, quantile_cont(net_profit, 0.05) AS p05,
       quantile_cont(net_profit, 0.95) AS p95
FROM ledger_trades GROUP BY model_name
