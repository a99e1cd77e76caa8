WITH files AS (
    SELECT payload_id, ticker, regexp_split_to_array(payload, '\r?\n') AS lines,
           string_split(lines[1], ',') AS head
    FROM feed_payloads WHERE feed = 'bars'
), split AS (
    SELECT payload_id, ticker, head, generate_subscripts(lines, 1)::INT AS line_no,
           string_split(unnest(lines), ',') AS cells
    FROM files
), picked AS (
    SELECT payload_id, line_no, ticker,
           cells[coalesce(list_position(head, 'Date'), list_position(head, 'Datetime'))]
               AS bar_time,
           list_transform(['Open', 'High', 'Low', 'Close'],
                          lambda title: cells[list_position(head, title)]) AS prices,
           cells[list_position(head, 'Volume')] AS traded
    FROM split WHERE line_no > 1 AND len(cells) = len(head)
)
SELECT payload_id, line_no, ticker, try_cast(bar_time[:19] AS TIMESTAMP) AS ts,
       try_cast(prices[1] AS DOUBLE) AS open_price, try_cast(prices[2] AS DOUBLE) AS high_price,
       try_cast(prices[3] AS DOUBLE) AS low_price, try_cast(prices[4] AS DOUBLE) AS close_price,
       try_cast(traded AS BIGINT) AS volume
FROM picked
WHERE regexp_full_match(bar_time,
                        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?)?')
  AND len(list_filter(prices,
      lambda price: regexp_full_match(price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))) = 4
  AND regexp_full_match(traded, '[+-]?\d+') AND ts IS NOT NULL AND volume IS NOT NULL
