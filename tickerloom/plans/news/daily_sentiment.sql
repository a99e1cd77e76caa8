-- uses: fetch_scores
WITH day_ends AS (
    SELECT ticker, fetched_at::DATE AS news_date, score, sentiment FROM fetch_scores
    QUALIFY row_number()
        OVER (PARTITION BY ticker, news_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT *, lag(sentiment) OVER (PARTITION BY ticker ORDER BY news_date) AS previous_sentiment
FROM day_ends
