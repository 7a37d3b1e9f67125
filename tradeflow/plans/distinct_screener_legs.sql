-- Distinct screener legs with their number of copies.
SELECT symbol, entry_time, close_time, entry_price, close_price, trades_count, pnl, maximum_drawdown, link, COUNT(*) AS copies FROM screener_legs GROUP BY symbol, entry_time, close_time, entry_price, close_price, trades_count, pnl, maximum_drawdown, link
