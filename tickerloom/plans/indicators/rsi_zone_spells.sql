-- uses: bar_indicators
WITH runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY ticker, rsi_zone ORDER BY n) AS run,
           n = max(n) OVER (PARTITION BY ticker) AS is_newest
    FROM bar_indicators
)
SELECT ticker, min(ts) AS start_ts, max(ts) AS end_ts, rsi_zone, count(*) AS bars,
       CASE rsi_zone WHEN 'overbought' THEN max(rsi) ELSE min(rsi) END AS extreme_rsi,
       bool_or(is_newest) AS ongoing
FROM runs WHERE rsi_zone IN ('overbought', 'oversold') GROUP BY ticker, rsi_zone, run
