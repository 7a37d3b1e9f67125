-- The 28-column reconciliation report.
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
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY symbol, deal_start, deal_exit
        ORDER BY time_diff NULLS LAST, open_msk, close_msk, id) AS rn
    FROM candidates
),
matches AS (
    SELECT symbol, least(deal_start, open_msk) AS min_time, deal_start, deal_exit, id, open_msk, close_msk, time_diff
    FROM ranked WHERE rn = 1
),
scr AS (
    SELECT d.symbol, d.deal_start, d.deal_exit,
           CAST(SUM(l.trades_count) AS BIGINT) AS scr_trade_count,
           SUM(l.pnl) AS scr_pnl,
           MAX(l.maximum_drawdown) AS scr_drawdown,
           MAX(l.link) AS scr_link,
           MAX(l.close_price) AS scr_close_price,
           CAST(COUNT(*) AS DOUBLE) * 10.0 AS scr_vol_usd
    FROM clipped_deals d
    LEFT JOIN screener_legs l
      ON l.symbol = d.symbol AND l.entry_time >= d.deal_start AND l.entry_time <= d.deal_exit
    GROUP BY d.symbol, d.deal_start, d.deal_exit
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
),
order_rows AS (
    SELECT id, unnest(CAST(orders AS JSON[])) AS o FROM ledger_trades WHERE orders IS NOT NULL
),
sell_prices AS (
    SELECT id,
           CASE WHEN json_type(o, '$.price') = 'VARCHAR' AND regexp_full_match(o->>'$.price', '[0-9]*\.?[0-9]+')
                THEN CAST(o->>'$.price' AS DOUBLE)
                WHEN json_type(o, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(o->>'$.price' AS DOUBLE) >= 0
                THEN CAST(o->>'$.price' AS DOUBLE) END AS price
    FROM order_rows
    WHERE o->>'$.side' = 'SELL'
),
min_sell AS (
    SELECT id, MIN(price) AS min_sell_price FROM sell_prices GROUP BY id
),
metric_trades AS (
    SELECT t.*, l.qty, l.avg_price_exit, l.realized_pnl, l.commission, l.funding, l.trades_count,
           l.profit_deposit, l.unit_percent, l.duration, l.maximum_drawdown, ms.min_sell_price
    FROM trades t
    JOIN ledger_trades l ON l.id = t.id
    LEFT JOIN min_sell ms ON ms.id = t.id
),
won AS (
    SELECT symbol, open_msk, close_msk, COUNT(*) AS m FROM matches WHERE id IS NOT NULL
    GROUP BY symbol, open_msk, close_msk
),
tmm AS (
    SELECT w.symbol, w.open_msk, w.close_msk,
           SUM(x.qty * x.avg_price_exit) * ANY_VALUE(w.m) AS tmm_vol_usd,
           SUM(x.realized_pnl) * ANY_VALUE(w.m) AS tmm_realized_pnl,
           SUM(x.commission) * ANY_VALUE(w.m) AS tmm_commission,
           SUM(x.funding) * ANY_VALUE(w.m) AS tmm_funding,
           CAST(SUM(x.trades_count) * ANY_VALUE(w.m) AS BIGINT) AS tmm_trade_count,
           SUM(x.profit_deposit) * ANY_VALUE(w.m) AS tmm_profit_deposit,
           MAX(x.unit_percent) AS tmm_unit_percent,
           CAST(MAX(x.duration) // 1000 AS BIGINT) AS tmm_duration_sec,
           MAX(x.maximum_drawdown) AS tmm_drawdown,
           MAX(x.avg_price_entry) AS tmm_avg_entry_price,
           MAX(x.avg_price_exit) AS tmm_exit_price,
           MAX(x.min_sell_price) AS tmm_first_entry_price
    FROM won w
    JOIN metric_trades x
      ON x.symbol = w.symbol AND x.open_msk >= w.open_msk AND x.open_msk <= w.close_msk
    GROUP BY w.symbol, w.open_msk, w.close_msk
)
SELECT m.symbol, m.min_time, m.deal_start AS scr_start_time, m.open_msk AS tmm_start_time,
       m.deal_exit AS scr_exit_time, m.close_msk AS tmm_close_time,
       CAST(t.tmm_duration_sec AS INTEGER) AS tmm_duration_sec,
       e.scr_first_entry_price, t.tmm_first_entry_price, e.scr_avg_entry_price, t.tmm_avg_entry_price,
       s.scr_close_price, t.tmm_exit_price,
       CAST(s.scr_trade_count AS INTEGER) AS scr_trade_count, CAST(t.tmm_trade_count AS INTEGER) AS tmm_trade_count,
       CAST(s.scr_vol_usd AS DOUBLE) AS scr_vol_usd, t.tmm_vol_usd, s.scr_pnl, t.tmm_unit_percent,
       t.tmm_profit_deposit, t.tmm_realized_pnl,
       CAST(s.scr_vol_usd * 0.001 AS DOUBLE) AS scr_commission, t.tmm_commission,
       CAST(s.scr_vol_usd * 0.0006 AS DOUBLE) AS scr_funding, t.tmm_funding,
       s.scr_drawdown, t.tmm_drawdown, s.scr_link
FROM matches m
LEFT JOIN scr s ON s.symbol = m.symbol AND s.deal_start = m.deal_start AND s.deal_exit = m.deal_exit
LEFT JOIN tmm t ON t.symbol = m.symbol AND t.open_msk = m.open_msk AND t.close_msk = m.close_msk
LEFT JOIN entry_stats e ON e.symbol = m.symbol AND e.deal_start = m.deal_start AND e.deal_exit = m.deal_exit
ORDER BY m.symbol, m.deal_start NULLS LAST
