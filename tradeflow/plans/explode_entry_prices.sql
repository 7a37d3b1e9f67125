-- One row per price written by a leg.
WITH leg_prices AS (
    SELECT symbol, entry_time, close_time,
           unnest(CASE WHEN starts_with(entry_price, '[')
                       THEN CASE WHEN trim(entry_price, '[]') = '' THEN []::VARCHAR[]
                                 ELSE string_split(trim(entry_price, '[]'), ',') END
                       ELSE [entry_price] END) AS piece
    FROM screener_legs
    WHERE entry_price IS NOT NULL
)
SELECT symbol, entry_time, close_time, CAST(trim(piece) AS DOUBLE) AS price FROM leg_prices
