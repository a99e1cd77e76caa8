-- uses: closes = numbered_prices, moving_indicators, exponential_means
SELECT ticker, seq, quote_ts, close_price AS price, rsi, macd, macd_signal, upper_band, middle_band,
       lower_band
FROM moving_indicators JOIN exponential_means USING (ticker, n)
