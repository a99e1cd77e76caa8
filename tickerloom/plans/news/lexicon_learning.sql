-- uses: titled = rated_titles, title_words
SELECT word, count(DISTINCT headline_id) AS headlines, count(*) AS occurrences,
       avg(sign * tone) AS learned_polarity, polarity AS lexicon_polarity
FROM title_words LEFT JOIN sentiment_lexicon USING (word)
WHERE word NOT IN ('not', 'no', 'never') GROUP BY word, polarity HAVING headlines >= 5
