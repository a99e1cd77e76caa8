-- uses: closes = numbered_timely_prices, moving_indicators, exponential_means
SELECT ticker, n AS quotes, seq, close_price AS price,
       rsi, macd, macd_signal, upper_band, middle_band, lower_band
FROM moving_indicators JOIN exponential_means USING (ticker, n)
QUALIFY n = max(n) OVER (PARTITION BY ticker)
