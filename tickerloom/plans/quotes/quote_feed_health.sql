-- uses: arrivals
SELECT ticker, quote_ts::DATE AS quote_date, count(*) AS quotes,
       sum(copies - 1)::BIGINT AS repeated,
       count(*) FILTER (is_late) AS late,
       count(*) FILTER (price_source = 'current_price') AS from_current,
       count(*) FILTER (price_source = 'regular_market_price') AS from_regular,
       count(*) FILTER (price_source = 'previous_close') AS from_previous,
       count(*) FILTER (price_source IS NULL) AS unpriced
FROM arrivals JOIN (SELECT seq, count(*) AS copies FROM quote_ticks GROUP BY seq) USING (seq)
GROUP BY ALL
