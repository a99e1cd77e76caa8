-- Each hour's last quote among those that were not late.
-- uses: timely_quotes
SELECT * FROM timely_quotes
QUALIFY seq = max(seq) OVER (PARTITION BY ticker, date_trunc('hour', quote_ts))
