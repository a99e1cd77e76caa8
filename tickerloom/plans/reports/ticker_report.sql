-- uses: valid_bars, newest_quotes, ticker_sentiment, technical_snapshot, linear_targets
SELECT ticker, price, coalesce(change_pct, 0) AS change_pct, coalesce(arrow, '─') AS arrow,
       score, coalesce(sentiment, 'Neutral') AS sentiment,
       coalesce(sufficient, false) AS sufficient,
       close_price, intraday_pct, volume, rsi, macd, macd_signal,
       upper_band, middle_band, lower_band, forecast_price
FROM (SELECT DISTINCT ticker FROM valid_bars)
LEFT JOIN newest_quotes USING (ticker)
LEFT JOIN ticker_sentiment USING (ticker)
LEFT JOIN technical_snapshot USING (ticker)
LEFT JOIN linear_targets USING (ticker)
