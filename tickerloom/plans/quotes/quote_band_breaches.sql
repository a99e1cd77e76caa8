-- uses: resolved_quotes, bollinger_bands
SELECT tick.ticker, seq, quote_ts, price, ts AS bar_ts, upper_band, lower_band,
       CASE WHEN price > upper_band THEN 'above' ELSE 'below' END AS side
FROM resolved_quotes tick
ASOF JOIN bollinger_bands bar ON tick.ticker = bar.ticker AND quote_ts::DATE::TIMESTAMP > ts
WHERE price > upper_band + 1e-6 OR price < lower_band - 1e-6
