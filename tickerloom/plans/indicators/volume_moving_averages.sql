-- uses: numbered_bars
WITH RECURSIVE means AS (
    SELECT ticker, n, volume::DOUBLE AS exp_mean FROM numbered_bars WHERE n = 1
    UNION ALL
    SELECT bar.ticker, bar.n, (1 - 2 / 21) * exp_mean + 2 / 21 * volume
    FROM means JOIN numbered_bars bar ON bar.ticker = means.ticker AND bar.n = means.n + 1
)
SELECT ticker, ts,
       CASE WHEN n >= 20 THEN avg(volume) OVER last_20 END AS moving_mean,
       CASE WHEN n >= 20 THEN list_stddev_samp(list(volume) OVER last_20) END AS moving_std,
       exp_mean
FROM numbered_bars JOIN means USING (ticker, n)
WINDOW last_20 AS (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING)
