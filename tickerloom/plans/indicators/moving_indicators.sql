-- RSI and Bollinger bands of the table closes(ticker, n, close_price).
WITH changes AS (
    SELECT *, close_price - lag(close_price) OVER (PARTITION BY ticker ORDER BY n) AS close_change,
           CASE WHEN close_change > 0 THEN close_change ELSE 0 END AS gain,
           CASE WHEN close_change < 0 THEN -close_change ELSE 0 END AS loss
    FROM closes
), frames AS (
    SELECT *,
           CASE WHEN n >= 14 THEN list_avg(list(gain) OVER last_14) END AS avg_gain,
           CASE WHEN n >= 14 THEN list_avg(list(loss) OVER last_14) END AS avg_loss,
           CASE WHEN n >= 20 THEN list_avg(list(close_price) OVER last_20) END AS middle_band,
           CASE WHEN n >= 20 THEN list_stddev_samp(list(close_price) OVER last_20) END AS close_std
    FROM changes
    WINDOW last_14 AS (PARTITION BY ticker ORDER BY n ROWS 13 PRECEDING),
           last_20 AS (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING)
)
SELECT *, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi,
       CASE WHEN round(rsi, 6) > 70 THEN 'overbought' WHEN round(rsi, 6) < 30 THEN 'oversold'
            WHEN rsi IS NOT NULL THEN 'neutral' END AS rsi_zone,
       middle_band + 2 * close_std AS upper_band, middle_band - 2 * close_std AS lower_band
FROM frames
