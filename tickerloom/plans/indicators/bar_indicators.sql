-- Every stored bar with its RSI and bands.
-- uses: closes = numbered_bars, moving_indicators
SELECT * FROM moving_indicators
