-- uses: valid_bars
SELECT ticker, count(ts) AS bars, min(ts) AS first_ts, max(ts) AS last_ts,
       bars >= 14 AS has_indicators, bars >= 20 AS has_bands, bars >= 30 AS has_forecast
FROM (SELECT DISTINCT ticker FROM valid_bars) LEFT JOIN bar_history USING (ticker)
GROUP BY ticker
