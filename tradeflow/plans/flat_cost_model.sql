-- Flat notional per leg and its costs, per clipped deal.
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
)
SELECT symbol, deal_start, deal_exit, scr_vol_usd, scr_vol_usd * 0.001 AS scr_commission, scr_vol_usd * 0.0006 AS scr_funding FROM scr
