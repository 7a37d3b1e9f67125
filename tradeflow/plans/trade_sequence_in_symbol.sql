-- Order of trades within model name and symbol by open time.
SELECT id, model_name, symbol, seq, open_time, prev_close, open_time < prev_close AS overlaps FROM (
    SELECT id, model_name, symbol, open_time,
           ROW_NUMBER() OVER w AS seq, LAG(close_time) OVER w AS prev_close
    FROM ledger_trades
    WINDOW w AS (PARTITION BY model_name, symbol ORDER BY open_time NULLS LAST, id)
)
