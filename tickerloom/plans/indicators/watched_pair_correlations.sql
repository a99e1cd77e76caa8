-- uses: sound_bars, watchlist_tickers
WITH daily AS (
    SELECT ticker, ts::DATE AS bar_date, arg_max(close_price, ts) AS price
    FROM sound_bars GROUP BY ALL
), changes AS (
    SELECT ticker, bar_date,
           price / lag(price) OVER (PARTITION BY ticker ORDER BY bar_date) - 1 AS change
    FROM daily QUALIFY change IS NOT NULL
), pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_lists
    FROM watchlist_tickers a JOIN watchlist_tickers b USING (report_id)
    WHERE a.ticker < b.ticker GROUP BY ALL
)
SELECT ticker_a, ticker_b, shared_lists, count(*) AS common_days,
       CASE WHEN least(max(a.change) - min(a.change), max(b.change) - min(b.change)) >= 1e-9
            THEN corr(a.change, b.change) END AS correlation
FROM pairs JOIN changes a ON a.ticker = ticker_a
JOIN changes b ON b.ticker = ticker_b AND b.bar_date = a.bar_date
GROUP BY ALL HAVING common_days >= 20
