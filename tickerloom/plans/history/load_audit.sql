-- uses: checked_bars, history_load
WITH classed AS (
    SELECT *,
           CASE WHEN row_number() OVER (PARTITION BY ingest_seq) > 1 THEN 'repeated'
                WHEN bad_fields <> '' THEN 'invalid'
                WHEN ingest_seq < max(ingest_seq) OVER in_batch THEN 'superseded'
                WHEN run_ts > min(run_ts) OVER in_feed OR in_history THEN 'already_stored'
                ELSE 'inserted' END AS fate
    FROM checked_bars
    LEFT JOIN (SELECT ticker, ts, true AS in_history FROM bar_history) USING (ticker, ts)
    WINDOW in_batch AS (PARTITION BY run_ts, ticker, ts, bad_fields),
           in_feed AS (PARTITION BY ticker, ts, bad_fields)
)
SELECT run_ts, ticker, count(*) AS received,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'invalid') AS invalid,
       count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'already_stored') AS already_stored,
       count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'already_stored' AND agrees IS NULL) AS conflicting
FROM classed
LEFT JOIN (SELECT *, true AS agrees FROM history_load)
    USING (ticker, ts, open_price, high_price, low_price, close_price, volume)
GROUP BY run_ts, ticker
