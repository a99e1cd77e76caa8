-- uses: added_bars
SELECT * FROM bar_history UNION ALL SELECT * EXCLUDE (ingest_seq, run_ts) FROM added_bars
