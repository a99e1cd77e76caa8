-- uses: closes = numbered_bars, exponential_means
SELECT ticker, ts, ema_fast, ema_slow, macd, macd_signal FROM closes
JOIN exponential_means USING (ticker, n)
