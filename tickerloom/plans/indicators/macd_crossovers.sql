-- uses: macd_series
SELECT ticker, ts, CASE WHEN macd > macd_signal THEN 'bullish' ELSE 'bearish' END AS direction,
       close_price, macd, macd_signal
FROM macd_series JOIN bar_history USING (ticker, ts)
WHERE abs(macd - macd_signal) > 1e-6
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY ts)
