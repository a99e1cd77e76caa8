-- The feed rows that a load appends to the history.
-- uses: valid_bars
SELECT * FROM valid_bars ANTI JOIN bar_history USING (ticker, ts)
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY run_ts, ingest_seq DESC) = 1
