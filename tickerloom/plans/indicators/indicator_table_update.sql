-- uses: closes = numbered_loaded_bars, moving_indicators, exponential_means
SELECT ticker, ts, close_price, rsi, macd, macd_signal, upper_band, middle_band, lower_band
FROM moving_indicators JOIN exponential_means USING (ticker, n)
