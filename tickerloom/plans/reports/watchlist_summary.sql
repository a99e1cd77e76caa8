-- uses: watchlist_tickers, ticker_report
SELECT report_id, count(ticker) AS tickers, count(*) FILTER (price <> 0) AS priced,
       count(*) FILTER (price <> 0 AND change_pct > 0) AS risers,
       count(*) FILTER (price <> 0 AND change_pct < 0) AS fallers,
       first(ticker ORDER BY abs(change_pct) DESC, ticker) FILTER (price <> 0) AS top_mover,
       first(change_pct ORDER BY abs(change_pct) DESC, ticker) FILTER (price <> 0)
           AS top_change_pct,
       count(*) FILTER (round(rsi, 6) > 70) AS overbought,
       count(*) FILTER (round(rsi, 6) < 30) AS oversold,
       count(*) FILTER (sentiment = 'Negative') AS negative_news
FROM watchlists
LEFT JOIN (SELECT * FROM watchlist_tickers JOIN ticker_report USING (ticker)) USING (report_id)
GROUP BY report_id
