-- Lowest and mean entry price per clipped deal.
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
leg_prices AS (
    SELECT symbol, entry_time, close_time,
           unnest(CASE WHEN starts_with(entry_price, '[')
                       THEN CASE WHEN trim(entry_price, '[]') = '' THEN []::VARCHAR[]
                                 ELSE string_split(trim(entry_price, '[]'), ',') END
                       ELSE [entry_price] END) AS piece
    FROM screener_legs
    WHERE entry_price IS NOT NULL
),
entry_stats AS (
    SELECT d.symbol, d.deal_start, d.deal_exit,
           MIN(CAST(trim(p.piece) AS DOUBLE)) AS scr_first_entry_price,
           AVG(CAST(trim(p.piece) AS DOUBLE)) AS scr_avg_entry_price
    FROM clipped_deals d
    JOIN leg_prices p
      ON p.symbol = d.symbol AND p.entry_time >= d.deal_start AND p.entry_time <= d.deal_exit
    GROUP BY d.symbol, d.deal_start, d.deal_exit
)
SELECT * FROM entry_stats
