-- The ledger with each repeated trade kept under its lowest id.
SELECT MIN(id) AS id, symbol, model_name, category_name, open_time, close_time, duration, qty, avg_price_entry, avg_price_exit, net_profit, realized_pnl, commission, funding, unit_percent, trades_count, maximum_drawdown, profit_deposit, orders, percent, max_win_percent, max_loose_percent, peak_qty, volume, closed_value, open_qty, rounded_qty FROM ledger_trades GROUP BY symbol, model_name, category_name, open_time, close_time, duration, qty, avg_price_entry, avg_price_exit, net_profit, realized_pnl, commission, funding, unit_percent, trades_count, maximum_drawdown, profit_deposit, orders, percent, max_win_percent, max_loose_percent, peak_qty, volume, closed_value, open_qty, rounded_qty
