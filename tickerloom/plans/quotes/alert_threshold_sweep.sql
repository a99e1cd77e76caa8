-- uses: observed = hourly_quotes, price_moves
SELECT ticker, threshold_pct, count(move_pct) AS moves,
       count(*) FILTER (abs(move_pct) >= threshold_pct) AS alerts,
       count(DISTINCT quote_ts::DATE) FILTER (abs(move_pct) >= threshold_pct) AS alert_days
FROM (SELECT DISTINCT ticker, unnest([1, 2, 3, 5, 10]) AS threshold_pct FROM quote_ticks)
LEFT JOIN price_moves USING (ticker)
GROUP BY ticker, threshold_pct
