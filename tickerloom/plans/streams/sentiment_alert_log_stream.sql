-- uses: negative_fetches
SELECT * FROM negative_fetches
