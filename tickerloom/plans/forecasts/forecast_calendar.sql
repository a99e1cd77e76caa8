WITH eligible AS (
    SELECT ticker, max(ts) AS last_ts FROM bar_history GROUP BY ticker HAVING count(*) >= 30
)
SELECT ticker, ts AS ds, close_price AS y, 0 AS days_ahead
FROM bar_history JOIN eligible USING (ticker)
UNION ALL
SELECT ticker, last_ts + to_days(ahead), NULL, ahead
FROM (SELECT *, unnest(range(1, 31))::INT AS ahead FROM eligible)
