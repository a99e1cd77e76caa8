-- uses: watchlist_tickers, newest_quotes
SELECT report_id, ticker, quote_ts, price, coalesce(change_pct, 0) AS change_pct,
       coalesce(arrow, '─') AS arrow
FROM watchlist_tickers LEFT JOIN newest_quotes USING (ticker)
