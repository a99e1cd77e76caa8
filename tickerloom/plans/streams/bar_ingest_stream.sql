-- uses: added_bars
SELECT ticker, ts, run_ts, ingest_seq, open_price, high_price, low_price, close_price, volume
FROM added_bars
