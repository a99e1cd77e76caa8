-- Each quote, and whether one with a later time had arrived before it.
-- uses: resolved_quotes
SELECT *, quote_ts < max(quote_ts) OVER (PARTITION BY ticker ORDER BY seq) AS is_late
FROM resolved_quotes
