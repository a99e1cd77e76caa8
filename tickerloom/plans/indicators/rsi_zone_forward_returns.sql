-- uses: bar_indicators
WITH outcomes AS (
    SELECT *, (lead(close_price, 5) OVER (PARTITION BY ticker ORDER BY n) - close_price)
               / close_price * 100 AS pct
    FROM bar_indicators
)
SELECT year(ts)::INT AS bar_year, rsi_zone, count(*) AS cases, avg(pct) AS mean_return_pct,
       median(pct) AS median_return_pct, avg((pct > 0)::INT) AS up_share
FROM outcomes WHERE rsi_zone IS NOT NULL AND close_price > 0 AND pct IS NOT NULL GROUP BY ALL
