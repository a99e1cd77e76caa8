-- uses: resolved_quotes
SELECT ticker, date_trunc('hour', quote_ts) AS hour_start, seq, quote_ts, price, change_pct
FROM resolved_quotes
QUALIFY row_number() OVER (PARTITION BY ticker, hour_start ORDER BY quote_ts DESC, seq DESC) = 1
