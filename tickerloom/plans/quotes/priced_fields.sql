-- The price and the day's change of each row of the table quote_fields.
WITH chosen AS (
    SELECT *,
           CASE WHEN current_price <> 0 AND NOT isnan(current_price) THEN 'current_price'
                WHEN regular_market_price <> 0 AND NOT isnan(regular_market_price)
                    THEN 'regular_market_price'
                WHEN previous_close <> 0 AND NOT isnan(previous_close) THEN 'previous_close'
           END AS price_source,
           CASE price_source WHEN 'current_price' THEN current_price
                             WHEN 'regular_market_price' THEN regular_market_price
                             WHEN 'previous_close' THEN previous_close END AS raw_price,
           CASE WHEN NOT isnan(change_pct) THEN change_pct ELSE 0 END AS raw_change
    FROM quote_fields
)
SELECT *, round(raw_price::VARCHAR::DECIMAL(38, 22), 4)::VARCHAR::DOUBLE AS price,
       round(raw_change::VARCHAR::DECIMAL(38, 22), 2)::VARCHAR::DOUBLE AS day_change
FROM chosen
