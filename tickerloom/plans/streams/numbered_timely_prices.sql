-- uses: timely_quotes
SELECT ticker, seq, price AS close_price, row_number() OVER (PARTITION BY ticker ORDER BY seq) AS n
FROM timely_quotes WHERE price IS NOT NULL
