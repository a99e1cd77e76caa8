-- The words of each row of the table titled, with the sign that a negator gives them.
WITH split AS (
    SELECT *, list_transform(regexp_extract_all(title, '\pL+'), lambda run: lower(run)) AS words
    FROM titled
)
SELECT * EXCLUDE (words, i), words[i] AS word,
       CASE WHEN i > 1 AND words[i - 1] IN ('not', 'no', 'never') THEN -1 ELSE 1 END AS sign
FROM (SELECT *, generate_subscripts(words, 1) AS i FROM split)
