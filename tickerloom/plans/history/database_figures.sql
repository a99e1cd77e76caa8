-- The analysis from the database, apart from the price that its fitted model forecasts.
-- uses: bar_history = loaded_bars_before_end, technical_snapshot, watchlist_tickers
SELECT ticker, coalesce(stored_bars, 0) AS stored_bars, ts,
       coalesce(sufficient, false) AS sufficient, close_price, intraday_pct, volume,
       rsi, macd, macd_signal, upper_band, middle_band, lower_band,
       CASE WHEN stored_bars >= 30 THEN ts + INTERVAL 30 DAY END AS forecast_ts
FROM (SELECT DISTINCT ticker FROM watchlist_tickers)
LEFT JOIN (SELECT ticker, count(*) AS stored_bars FROM bar_history GROUP BY ticker) USING (ticker)
LEFT JOIN technical_snapshot USING (ticker)
