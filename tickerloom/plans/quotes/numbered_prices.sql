-- uses: resolved_quotes
SELECT ticker, seq, quote_ts, price AS close_price,
       row_number() OVER (PARTITION BY ticker ORDER BY quote_ts, seq) AS n
FROM resolved_quotes WHERE price IS NOT NULL
