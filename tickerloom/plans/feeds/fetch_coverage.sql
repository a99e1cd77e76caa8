-- uses: valid_bars, watchlist_tickers
SELECT report_id, count(ticker) AS requested, count(*) FILTER (is_fetched) AS fetched,
       coalesce(string_agg(ticker, ',' ORDER BY ticker) FILTER (NOT is_fetched), '') AS missing
FROM watchlists
LEFT JOIN (SELECT *, ticker IN (SELECT ticker FROM valid_bars) AS is_fetched
           FROM watchlist_tickers) USING (report_id)
GROUP BY report_id
