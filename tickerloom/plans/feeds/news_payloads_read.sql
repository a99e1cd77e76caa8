WITH arrays AS (
    SELECT *, json_extract(CASE WHEN json_type(try_cast(payload AS JSON)) = 'ARRAY'
                           THEN payload END, '$[*]') AS items
    FROM feed_payloads WHERE feed = 'news'
), elements AS (
    SELECT payload_id, generate_subscripts(items, 1)::INT AS pos, ticker, fetched_at,
           unnest(items) AS item
    FROM arrays WHERE len(list_filter(items, lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) = 0
)
SELECT * EXCLUDE (item),
       CASE WHEN json_type(item, '$.title') = 'VARCHAR'
            THEN json_extract_string(item, '$.title') END AS title,
       CASE WHEN json_type(item, '$.link') = 'VARCHAR'
            THEN json_extract_string(item, '$.link') END AS link
FROM elements
