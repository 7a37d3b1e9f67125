-- Per symbol: open legs, earliest entry and their profit.
SELECT symbol, COUNT(*) AS open_legs, MIN(entry_time) AS first_entry, SUM(pnl) AS pnl
FROM screener_legs WHERE close_time IS NULL GROUP BY symbol
