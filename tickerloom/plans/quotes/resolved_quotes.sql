-- uses: quote_fields = distinct_quotes, priced_fields
SELECT seq, ticker, quote_ts, price, price_source, day_change AS change_pct,
       CASE WHEN day_change > 0 THEN '▲' WHEN day_change < 0 THEN '▼' ELSE '─' END AS arrow
FROM priced_fields
