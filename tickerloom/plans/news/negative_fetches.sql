-- uses: fetch_scores
SELECT fetch_id, ticker, fetched_at, score,
       printf('%s: Strong negative (%.2f)', ticker,
              round(score::VARCHAR::DECIMAL(38, 8), 2)::DOUBLE) AS message
FROM fetch_scores WHERE sentiment = 'Negative'
