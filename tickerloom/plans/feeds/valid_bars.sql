-- The feed rows that can be loaded.
-- uses: checked_bars
SELECT ingest_seq, run_ts, ticker, ts, open_price, high_price, low_price, close_price, volume
FROM checked_bars WHERE bad_fields = ''
