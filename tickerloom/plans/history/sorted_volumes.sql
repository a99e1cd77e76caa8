-- All volumes of each exchange and month, among which the estimated quantiles must stand.
SELECT regexp_extract(ticker, '\.([^.]*)$', 1) AS exchange_code,
       date_trunc('month', ts)::DATE AS month_start,
       list(volume ORDER BY volume) AS volumes
FROM bar_history GROUP BY ALL
