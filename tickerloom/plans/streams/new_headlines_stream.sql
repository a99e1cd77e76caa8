-- uses: fetched_articles, headline_polarity
SELECT ticker, link, fetch_id, pos, fetched_at, title, polarity
FROM fetched_articles JOIN headline_polarity USING (fetch_id, pos, ticker)
WHERE link <> '' QUALIFY row_number() OVER (PARTITION BY ticker, link ORDER BY fetch_id, pos) = 1
