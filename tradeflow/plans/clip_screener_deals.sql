-- Deals overlapping the model's bounds.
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
)
SELECT symbol, deal_start, deal_exit, entry_prices, leg_count FROM clipped_deals
