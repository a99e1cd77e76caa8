-- uses: fetch_scores, newest_fetches
SELECT ticker, fetch_id, headlines, score, sentiment FROM fetch_scores
JOIN newest_fetches USING (fetch_id)
