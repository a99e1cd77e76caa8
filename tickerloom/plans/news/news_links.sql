-- uses: fetched_articles, newest_fetches
SELECT ticker, pos, title, link,
       '• [' || coalesce(title, 'N/A') || '](' || coalesce(link, 'N/A') || ')' AS markdown
FROM fetched_articles JOIN newest_fetches USING (fetch_id) WHERE pos <= 3
