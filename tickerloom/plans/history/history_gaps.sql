-- uses: valid_bars
WITH steps AS (
    SELECT ticker, lag(ts) OVER (PARTITION BY ticker ORDER BY ts) AS gap_start, ts AS gap_end,
           (gap_end::DATE - gap_start::DATE)::INT AS gap_days
    FROM bar_history
)
SELECT *, (SELECT count(DISTINCT ts) FROM valid_bars
           WHERE valid_bars.ticker = steps.ticker AND ts > gap_start
               AND ts < gap_end) AS refill_bars
FROM steps WHERE gap_days > 7
