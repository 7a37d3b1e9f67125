-- Typed ledger with the calendar date of each close.
SELECT *, CAST(close_time AS DATE) AS close_date FROM ledger_trades
