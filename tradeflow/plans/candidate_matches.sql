-- Full outer band join of clipped deals and clipped trades.
WITH bounds AS (
    SELECT MIN(open_time) + INTERVAL 3 HOUR AS lo, MAX(close_time) + INTERVAL 3 HOUR AS hi
    FROM ledger_trades
    WHERE contains(model_name, '1233')
),
deals AS (
    SELECT l.symbol,
           MIN(l.entry_time) AS deal_start,
           l.close_time AS deal_exit,
           CASE WHEN bool_or(l.entry_price IS NULL)
                THEN list_append(list_sort(list_distinct(list(l.entry_price))), NULL)
                ELSE list_sort(list_distinct(list(l.entry_price))) END AS entry_prices,
           COUNT(*) AS leg_count
    FROM screener_legs l, bounds b
    WHERE l.close_time IS NOT NULL AND l.close_time >= b.lo AND l.entry_time <= b.hi
    GROUP BY l.symbol, l.close_time
),
clipped_deals AS (
    SELECT d.* FROM deals d, bounds b WHERE d.deal_start <= b.hi AND d.deal_exit >= b.lo
),
trades AS (
    SELECT id, symbol, open_time + INTERVAL 3 HOUR AS open_msk, close_time + INTERVAL 3 HOUR AS close_msk,
           avg_price_entry, orders
    FROM ledger_trades
    WHERE contains(model_name, '1233') AND open_time IS NOT NULL AND close_time IS NOT NULL
),
span AS (SELECT MIN(deal_start) AS s, MAX(deal_exit) AS e FROM clipped_deals),
clipped_trades AS (
    SELECT t.* FROM trades t, span WHERE t.open_msk <= span.e AND t.close_msk >= span.s
),
candidates AS (
    SELECT COALESCE(d.symbol, t.symbol) AS symbol, d.deal_start, d.deal_exit, t.id, t.open_msk, t.close_msk,
           abs(epoch_us(t.open_msk) - epoch_us(d.deal_start)) / 1000000.0 AS time_diff
    FROM clipped_deals d
    FULL OUTER JOIN clipped_trades t
      ON d.symbol = t.symbol
     AND t.open_msk BETWEEN d.deal_start - INTERVAL 3 HOUR AND d.deal_exit + INTERVAL 3 HOUR
)
SELECT * FROM candidates
