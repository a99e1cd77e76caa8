-- Each request's distinct tickers.
-- uses: watchlist_symbols
SELECT DISTINCT report_id, ticker FROM watchlist_symbols
