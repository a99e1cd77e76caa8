WITH sound AS (
    SELECT *, CASE WHEN close_price > 0 THEN close_price END AS sound FROM bar_history
), compared AS (
    SELECT *, lag(close_price) OVER in_time AS close_before,
           lead(close_price) OVER in_time AS close_after,
           coalesce(lag(sound) OVER in_time, lag(sound, 2) OVER in_time,
                    lead(sound, 2) OVER in_time) AS one,
           coalesce(lead(sound) OVER in_time, lead(sound, 2) OVER in_time,
                    lag(sound, 2) OVER in_time) AS other
    FROM sound
    WINDOW in_time AS (PARTITION BY ticker ORDER BY ts)
)
SELECT ticker, ts, close_before, close_price, close_after,
       concat_ws(',',
                 CASE WHEN least(open_price, high_price, low_price, close_price) <= 0
                      THEN 'not_positive' END,
                 CASE WHEN close_price < low_price OR close_price > high_price
                      THEN 'close_outside_range' END,
                 CASE WHEN close_price > 10 * greatest(one, other)
                           OR 10 * close_price < least(one, other) THEN 'spike' END) AS findings
FROM compared
WHERE findings <> ''
