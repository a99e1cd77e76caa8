-- Each request's tickers in order, or the default list.
WITH typed AS (
    SELECT report_id,
           list_filter(
               list_transform(string_split(coalesce(symbols, ''), ','),
                              lambda piece: upper(regexp_replace(piece,
                                  '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))),
               lambda piece: piece <> '') AS pieces
    FROM watchlists
)
SELECT report_id, generate_subscripts(pieces, 1) AS pos, unnest(pieces) AS ticker,
       false AS from_defaults
FROM typed
UNION ALL
SELECT report_id, pos, ticker, true
FROM typed JOIN default_tickers ON len(pieces) = 0
