-- uses: bar_batches_clean
WITH newest AS (
    SELECT * FROM bar_batches_clean QUALIFY run_ts = max(run_ts) OVER (PARTITION BY ticker)
), ratios AS (
    SELECT ticker, count(*) AS bars, median(newest.close_price / old.close_price) AS ratio
    FROM newest JOIN bar_history old USING (ticker, ts)
    WHERE newest.close_price > 0 AND old.close_price > 0
    GROUP BY ticker
), factors AS (
    SELECT bar_history.*, coalesce(bars, 0) AS overlap_bars,
           CASE WHEN bars >= 3 AND abs(ratio - 1) > 0.0005 THEN ratio ELSE 1 END AS factor
    FROM bar_history LEFT JOIN ratios USING (ticker)
)
SELECT * REPLACE (open_price * factor AS open_price, high_price * factor AS high_price,
                  low_price * factor AS low_price, close_price * factor AS close_price)
FROM factors
