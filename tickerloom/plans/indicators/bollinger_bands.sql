-- uses: bar_indicators
SELECT ticker, ts, close_std, upper_band, middle_band, lower_band FROM bar_indicators
