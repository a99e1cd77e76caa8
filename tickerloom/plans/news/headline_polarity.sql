-- uses: titled = fetched_articles, title_words
SELECT fetch_id, pos, ticker, count(opinion)::INT AS matched_words,
       coalesce(avg(opinion), 0) AS polarity
FROM titled
LEFT JOIN (SELECT fetch_id, pos, sign * polarity AS opinion FROM title_words
           JOIN sentiment_lexicon USING (word)) USING (fetch_id, pos)
WHERE title <> '' GROUP BY fetch_id, pos, ticker
