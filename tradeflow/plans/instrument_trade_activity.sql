-- Per listed instrument: trades, legs and notional.
SELECT i.symbol, i.status, COALESCE(t.trades, 0) AS trades, COALESCE(g.legs, 0) AS legs, t.volume_usd
FROM instruments i
LEFT JOIN (SELECT symbol, COUNT(*) AS trades, SUM(qty * avg_price_exit) AS volume_usd FROM ledger_trades GROUP BY symbol) t
  ON t.symbol = i.symbol
LEFT JOIN (SELECT symbol, COUNT(*) AS legs FROM screener_legs GROUP BY symbol) g ON g.symbol = i.symbol
