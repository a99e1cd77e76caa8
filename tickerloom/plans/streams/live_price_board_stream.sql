-- uses: watchlist_tickers, newest_quotes
SELECT ticker, seq, quote_ts, price, coalesce(change_pct, 0) AS change_pct,
       coalesce(arrow, '─') AS arrow
FROM (SELECT DISTINCT ticker FROM watchlist_tickers) LEFT JOIN newest_quotes USING (ticker)
