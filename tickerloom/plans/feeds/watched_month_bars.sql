-- uses: valid_bars, watchlist_tickers
SELECT DISTINCT * FROM valid_bars
WHERE ticker IN (SELECT ticker FROM watchlist_tickers)
  AND ts::DATE > run_ts::DATE - INTERVAL 1 MONTH AND ts::DATE <= run_ts::DATE
