-- uses: bar_indicators
SELECT ticker, ts, avg_gain, avg_loss, rsi, rsi_zone FROM bar_indicators
