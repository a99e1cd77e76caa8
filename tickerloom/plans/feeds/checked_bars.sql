-- Every feed row with its wall-clock time and the fields at fault.
SELECT *,
       CASE WHEN regexp_full_match(bar_time,
           '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(bar_time[:19] AS TIMESTAMP) END AS ts,
       concat_ws(',',
                 CASE WHEN ts IS NULL THEN 'bar_time' END,
                 CASE WHEN isnan(open_price) IS NOT FALSE THEN 'open_price' END,
                 CASE WHEN isnan(high_price) IS NOT FALSE THEN 'high_price' END,
                 CASE WHEN isnan(low_price) IS NOT FALSE THEN 'low_price' END,
                 CASE WHEN isnan(close_price) IS NOT FALSE THEN 'close_price' END,
                 CASE WHEN volume IS NULL THEN 'volume' END) AS bad_fields
FROM bar_feed
