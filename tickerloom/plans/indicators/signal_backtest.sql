-- uses: bar_history = sound_bars, rsi_series, macd_crossovers, band_breakouts
WITH signals AS (
    SELECT ticker, ts, 'rsi' AS strategy, rsi_zone = 'oversold' AS buy
    FROM rsi_series WHERE rsi_zone <> 'neutral'
    UNION ALL SELECT ticker, ts, 'macd', direction = 'bullish' FROM macd_crossovers
    UNION ALL SELECT ticker, ts, 'bands', side = 'below' FROM band_breakouts
), positions AS (
    SELECT ticker, strategy, ts, close_price,
           coalesce(last_value(buy IGNORE NULLS) OVER (
               PARTITION BY ticker, strategy ORDER BY ts
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS invested
    FROM (SELECT *, unnest(['rsi', 'macd', 'bands']) AS strategy FROM bar_history)
    LEFT JOIN signals USING (ticker, ts, strategy)
), steps AS (
    SELECT *, invested AND NOT lag(invested, 1, false) OVER in_time AS bought,
           CASE WHEN lag(invested) OVER in_time THEN close_price / lag(close_price) OVER in_time
                ELSE 1 END AS growth
    FROM positions WINDOW in_time AS (PARTITION BY ticker, strategy ORDER BY ts)
), valued AS (
    SELECT *, product(growth) OVER (PARTITION BY ticker, strategy ORDER BY ts) AS wealth FROM steps
), peaked AS (
    SELECT *, max(wealth) OVER (PARTITION BY ticker, strategy ORDER BY ts) AS peak FROM valued
)
SELECT ticker, strategy, count(*) FILTER (bought) AS trades,
       (arg_max(wealth, ts) - 1) * 100 AS return_pct,
       max(1 - wealth / peak) * 100 AS max_drawdown_pct,
       (arg_max(close_price, ts) / arg_min(close_price, ts) - 1) * 100 AS hold_return_pct
FROM peaked GROUP BY ticker, strategy
