-- uses: valid_bars
WITH latest AS (
    SELECT * EXCLUDE (ingest_seq, run_ts) FROM valid_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY run_ts DESC, ingest_seq DESC) = 1
), merged AS (
    SELECT * FROM latest UNION ALL SELECT * FROM bar_history ANTI JOIN latest USING (ticker, ts)
)
SELECT merged.*,
       CASE WHEN bar_history.ts IS NULL THEN 'inserted' WHEN merged = bar_history THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM merged
LEFT JOIN bar_history ON merged.ticker = bar_history.ticker AND merged.ts = bar_history.ts
