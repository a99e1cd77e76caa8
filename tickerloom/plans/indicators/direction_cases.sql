-- The labels and features that the direction model is fitted to.
-- uses: bar_indicators, macd_series
SELECT (lead(close_price) OVER (PARTITION BY ticker ORDER BY ts) > close_price)::DOUBLE AS rises,
       1 AS intercept, rsi / 100 - 0.5 AS centred_rsi,
       (close_price - middle_band) / (2 * close_std) AS band,
       sign(macd - macd_signal) * (abs(macd - macd_signal) > 1e-6)::INT AS macd_side
FROM bar_indicators JOIN macd_series USING (ticker, ts)
QUALIFY rises IS NOT NULL AND rsi IS NOT NULL AND close_std > 0
