-- uses: quote_fields = parsed_quote_payloads, priced_fields
SELECT payload_id, ticker, quote_ts, readable, current_price, regular_market_price, previous_close,
       change_pct AS source_change_pct, price, day_change AS change_pct
FROM priced_fields
