-- Ledger symbols missing from the instrument list.
SELECT c.symbol, c.trades,
       EXISTS (SELECT 1 FROM instruments i
               WHERE i.symbol = upper(regexp_replace(c.symbol, '^\s+|\s+$', '', 'g'))) AS normalised_listed
FROM (SELECT symbol, COUNT(*) AS trades FROM ledger_trades GROUP BY symbol) c
WHERE NOT EXISTS (SELECT 1 FROM instruments i WHERE i.symbol = c.symbol)
