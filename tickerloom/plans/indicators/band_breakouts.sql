-- uses: bar_indicators
SELECT ticker, ts,
       CASE WHEN close_price > upper_band + 1e-6 THEN 'above'
            WHEN close_price < lower_band - 1e-6 THEN 'below' END AS side,
       close_price, upper_band, lower_band,
       volume / nullif(avg(volume) OVER (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING), 0)
           AS volume_ratio
FROM bar_indicators QUALIFY side IS NOT NULL
