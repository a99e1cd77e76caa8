-- uses: timely_polls, ticker_report, fetch_scores
WITH ticks AS (
    SELECT ticker, date_trunc('hour', quote_ts) + INTERVAL 1 HOUR AS tick_ts, price, change_pct
    FROM timely_polls
), informed AS (
    SELECT ticks.ticker, tick_ts,
           '─── UPDATE ' || strftime(tick_ts, '%H:%M:%S') || ' ───' AS heading,
           price, change_pct, score, coalesce(sentiment, 'Neutral') AS sentiment
    FROM ticks LEFT JOIN fetch_scores news ON news.ticker = ticks.ticker AND fetched_at < tick_ts
    QUALIFY row_number() OVER (PARTITION BY ticks.ticker, tick_ts
                               ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT informed.*, rsi, macd, macd_signal, upper_band, middle_band, lower_band, forecast_price
FROM informed JOIN ticker_report USING (ticker)
