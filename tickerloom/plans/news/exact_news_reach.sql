-- The counts that the news reach estimates.
-- uses: fetched_articles
SELECT regexp_extract(ticker, '\.([^.]*)$', 1) AS exchange_code, fetched_at::DATE AS news_date,
       count(DISTINCT fetch_id) AS fetches, count(link) AS sightings,
       count(DISTINCT link) AS stories,
       count(DISTINCT ticker) FILTER (link IS NOT NULL) AS covered_tickers
FROM (SELECT DISTINCT fetch_id, ticker, fetched_at FROM news_feed)
LEFT JOIN (SELECT fetch_id, link FROM fetched_articles WHERE link <> '') USING (fetch_id)
GROUP BY ALL
