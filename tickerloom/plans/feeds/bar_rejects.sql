-- uses: checked_bars
SELECT ingest_seq, run_ts, ticker, bar_time, bad_fields, count(*) AS copies
FROM checked_bars WHERE bad_fields <> '' GROUP BY ALL
