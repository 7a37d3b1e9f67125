-- Screener legs as stored.
SELECT * FROM screener_legs
