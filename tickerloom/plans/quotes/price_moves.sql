-- The moves between consecutive prices of the table observed.
SELECT ticker, seq, quote_ts,
       lag(price) OVER (PARTITION BY ticker ORDER BY quote_ts, seq) AS old_price,
       price AS new_price, (new_price - old_price) / old_price * 100 AS move_pct
FROM observed WHERE price IS NOT NULL QUALIFY old_price <> 0
