-- uses: observed = timely_polls, price_moves, watchlist_tickers
SELECT report_id, price_moves.*
FROM watchlists JOIN watchlist_tickers USING (report_id) JOIN price_moves USING (ticker)
WHERE real_time AND NOT isnan(alert_threshold) AND abs(move_pct) >= alert_threshold
