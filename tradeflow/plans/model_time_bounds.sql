-- Earliest shifted open and latest shifted close of model 1233.
WITH bounds AS (
    SELECT MIN(open_time) + INTERVAL 3 HOUR AS lo, MAX(close_time) + INTERVAL 3 HOUR AS hi
    FROM ledger_trades
    WHERE contains(model_name, '1233')
)
SELECT lo, hi FROM bounds
