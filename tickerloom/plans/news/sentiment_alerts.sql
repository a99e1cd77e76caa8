-- uses: negative_fetches, newest_fetches
SELECT ticker, score, message FROM negative_fetches JOIN newest_fetches USING (fetch_id)
