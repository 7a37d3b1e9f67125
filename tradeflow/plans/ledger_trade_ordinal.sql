-- Global position by close time and id, with the ledger-wide running profit.
SELECT id, close_time,
       ROW_NUMBER() OVER (ORDER BY close_time NULLS LAST, id) AS ordinal,
       SUM(net_profit) OVER (ORDER BY close_time NULLS LAST, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_profit
FROM ledger_trades
