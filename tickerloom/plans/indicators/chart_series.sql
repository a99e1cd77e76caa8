-- uses: closes = last_90_bars, moving_indicators
SELECT ticker, ts, n::INT AS bar_no, close_price, upper_band, lower_band, rsi, rsi_zone
FROM moving_indicators
