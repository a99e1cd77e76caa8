-- The numbers of each quote response.
WITH objects AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM feed_payloads WHERE feed = 'quote'
), parsed AS (
    SELECT *,
           list_transform(
               json_extract(body,
                   ['$.currentPrice', '$.regularMarketPrice', '$.previousClose',
                    '$.regularMarketChangePercent']),
               lambda item: CASE WHEN json_type(item) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                 THEN item::DOUBLE END) AS numbers
    FROM objects
)
SELECT payload_id, ticker, fetched_at AS quote_ts, body IS NOT NULL AS readable,
       numbers[1] AS current_price,
       numbers[2] AS regular_market_price, numbers[3] AS previous_close, numbers[4] AS change_pct
FROM parsed
