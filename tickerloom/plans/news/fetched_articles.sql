-- Every entry of every distinct fetch.
SELECT fetch_id, ticker, fetched_at, generate_subscripts(articles, 1)::INT AS pos,
       unnest(articles).title AS title, unnest(articles).link AS link
FROM (SELECT DISTINCT * FROM news_feed)
