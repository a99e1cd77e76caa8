-- uses: price_board, chart_series, news_links
SELECT ticker, price, change_pct, arrow,
       CASE WHEN price <> 0 THEN '$' || round(price::VARCHAR::DECIMAL(38, 8), 2)
            ELSE 'N/A' END AS price_text,
       printf('%+.2f%%', change_pct) AS change_text,
       ts AS latest_ts, close_price, coalesce(bar_no, 0)::BIGINT AS chart_bars, upper_band,
       lower_band, rsi, news_text
FROM (SELECT DISTINCT ticker, price, change_pct, arrow FROM price_board)
LEFT JOIN (SELECT * FROM chart_series QUALIFY ts = max(ts) OVER (PARTITION BY ticker))
    USING (ticker)
LEFT JOIN (SELECT ticker, string_agg(markdown, chr(10) ORDER BY pos) AS news_text FROM news_links
           GROUP BY ticker) USING (ticker)
