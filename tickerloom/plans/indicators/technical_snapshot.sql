-- uses: closes = last_30_bars, moving_indicators, exponential_means
WITH figures AS (
    SELECT ticker, close_price, volume,
           CASE WHEN open_price = 0 THEN 0
                ELSE (close_price - open_price) / open_price * 100 END AS intraday_pct,
           rsi, macd, macd_signal, upper_band, middle_band, lower_band
    FROM moving_indicators JOIN exponential_means USING (ticker, n) WHERE recency = 1 AND n >= 14
)
SELECT *
FROM (SELECT ticker, ts, n::INT AS bars, n >= 14 AS sufficient FROM closes WHERE recency = 1)
LEFT JOIN figures USING (ticker)
