-- uses: bar_indicators, band_breakouts
WITH day_ends AS (
    SELECT * FROM bar_indicators QUALIFY ts = max(ts) OVER (PARTITION BY ticker, ts::DATE)
)
SELECT regexp_extract(ticker, '\.([^.]*)$', 1) AS exchange_code, ts::DATE AS bar_date,
       count(*) AS tickers,
       count(*) FILTER (close_change > 0) AS risers,
       count(*) FILTER (close_change < 0) AS fallers,
       count(*) FILTER (close_change = 0) AS unchanged,
       count(*) FILTER (rsi_zone = 'overbought') AS overbought,
       count(*) FILTER (rsi_zone = 'oversold') AS oversold,
       count(*) FILTER (side = 'above') AS above_band,
       count(*) FILTER (side = 'below') AS below_band
FROM day_ends LEFT JOIN band_breakouts USING (ticker, ts) GROUP BY ALL
