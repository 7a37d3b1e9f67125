-- Groups of trades recorded more than once under different ids.
SELECT MIN(id) AS first_id, COUNT(*) AS copies, list_sort(list(id)) AS ids
FROM ledger_trades GROUP BY symbol, model_name, category_name, open_time, close_time, duration, qty, avg_price_entry, avg_price_exit, net_profit, realized_pnl, commission, funding, unit_percent, trades_count, maximum_drawdown, profit_deposit, orders, percent, max_win_percent, max_loose_percent, peak_qty, volume, closed_value, open_qty, rounded_qty HAVING COUNT(*) >= 2
