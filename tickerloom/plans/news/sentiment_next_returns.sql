-- uses: daily_sentiment
WITH sessions AS (
    SELECT ticker, ts::DATE AS news_date,
           (lead(close_price) OVER (PARTITION BY ticker ORDER BY ts) - close_price)
               / close_price * 100 AS pct
    FROM bar_history QUALIFY ts = max(ts) OVER (PARTITION BY ticker, ts::DATE) AND close_price > 0
)
SELECT regexp_extract(ticker, '\.([^.]*)$', 1) AS exchange_code, sentiment, count(*) AS cases,
       avg(score) AS mean_score, avg(pct) AS mean_return_pct, avg((pct > 0)::INT) AS up_share,
       CASE WHEN count(*) >= 3 AND min(score) < max(score)
           AND min(pct) < max(pct) THEN corr(score, pct) END AS correlation
FROM daily_sentiment JOIN sessions USING (ticker, news_date)
WHERE score IS NOT NULL AND pct IS NOT NULL GROUP BY exchange_code, sentiment
