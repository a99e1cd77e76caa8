-- uses: valid_bars
SELECT run_ts, ticker, ts, ingest_seq, open_price, high_price, low_price, close_price, volume,
       count(*) OVER (PARTITION BY run_ts, ticker, ts) AS versions
FROM (SELECT DISTINCT * FROM valid_bars)
QUALIFY row_number() OVER (PARTITION BY run_ts, ticker, ts ORDER BY ingest_seq DESC) = 1
