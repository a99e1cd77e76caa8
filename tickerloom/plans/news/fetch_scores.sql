-- The score, label and lead title of every distinct fetch.
-- uses: fetched_articles, headline_polarity
WITH first_five AS (
    SELECT fetch_id, pos, title, polarity FROM headline_polarity
    JOIN fetched_articles USING (fetch_id, pos) WHERE pos <= 5
)
SELECT fetch_id, ticker, fetched_at, count(pos)::INT AS headlines, avg(polarity) AS score,
       CASE WHEN round(score, 9) > 0.15 THEN 'Positive'
            WHEN round(score, 9) < -0.15 THEN 'Negative' ELSE 'Neutral' END AS sentiment,
       arg_min(title, pos) AS lead_title
FROM (SELECT DISTINCT fetch_id, ticker, fetched_at FROM news_feed)
LEFT JOIN first_five USING (fetch_id)
GROUP BY fetch_id, ticker, fetched_at
