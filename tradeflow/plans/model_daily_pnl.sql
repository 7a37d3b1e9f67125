-- Per model name and close date: trades, profit, costs, notional.
SELECT model_name, CAST(close_time AS DATE) AS close_date, COUNT(*) AS trades,
       SUM(net_profit) AS net_profit, SUM(realized_pnl) AS realized_pnl, SUM(commission) AS commission,
       SUM(funding) AS funding, SUM(qty * avg_price_exit) AS volume_usd
FROM ledger_trades WHERE close_time IS NOT NULL
GROUP BY model_name, CAST(close_time AS DATE)
