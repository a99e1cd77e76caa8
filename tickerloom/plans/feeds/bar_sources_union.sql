-- uses: valid_bars, bar_files_read
SELECT 'feed' AS origin, run_ts AS fetched_at, * EXCLUDE (ingest_seq, run_ts) FROM valid_bars
UNION ALL
SELECT 'file', fetched_at, bar.* EXCLUDE (payload_id, line_no)
FROM bar_files_read bar JOIN feed_payloads USING (payload_id)
