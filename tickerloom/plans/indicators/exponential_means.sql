-- The MACD recurrence over the table closes(ticker, n, close_price).
WITH RECURSIVE means AS (
    SELECT ticker, n, close_price AS ema_fast, close_price AS ema_slow, 0::DOUBLE AS macd_signal
    FROM closes WHERE n = 1
    UNION ALL
    SELECT closes.ticker, closes.n,
           (1 - 2 / 13) * ema_fast + 2 / 13 * close_price AS fast,
           (1 - 2 / 27) * ema_slow + 2 / 27 * close_price AS slow,
           (1 - 2 / 10) * macd_signal + 2 / 10 * (fast - slow)
    FROM means JOIN closes ON closes.ticker = means.ticker AND closes.n = means.n + 1
)
SELECT *, ema_fast - ema_slow AS macd FROM means
