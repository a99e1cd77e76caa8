-- uses: bar_indicators
SELECT ticker, ts, close_change, gain, loss,
       CASE WHEN open_price = 0 THEN 0
            ELSE (close_price - open_price) / open_price * 100 END AS intraday_pct
FROM bar_indicators
