SELECT *, row_number() OVER (ORDER BY ts) AS bar_no
FROM bar_history
WHERE ticker = (SELECT arg_min(ticker, pos) FROM default_tickers)
  AND ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2025-03-01'
