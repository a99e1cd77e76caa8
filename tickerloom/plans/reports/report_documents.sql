-- uses: watchlist_tickers, valid_bars
-- uses: price_lines, sentiment_lines, technical_lines, forecast_lines, sentiment_alerts
WITH entries AS (
    SELECT report_id, ticker,
           coalesce(price_lines.line_text,
                    ticker || repeat(' ', 8 - length(ticker)) || '  N/A') AS price,
           [coalesce(sentiment_lines.line_text, '• ' || ticker || ': Neutral 😐 | Score: N/A'),
            coalesce(technical_lines.line_text, '   Technical: Insufficient data'), ''] AS analysis,
           forecast_lines.line_text AS forecast, message
    FROM watchlist_tickers
    LEFT JOIN price_lines USING (ticker)
    LEFT JOIN sentiment_lines USING (ticker)
    LEFT JOIN technical_lines USING (ticker)
    LEFT JOIN forecast_lines USING (ticker)
    LEFT JOIN sentiment_alerts USING (ticker)
    WHERE ticker IN (SELECT ticker FROM valid_bars)
), itemised AS (
    SELECT report_id,
           list_concat(['Stock Report ─ 2025-03-08 00:05 EET', '', 'LIVE PRICES:'],
                       list(price ORDER BY ticker),
                       ['', '=== SENTIMENT & TECHNICAL ANALYSIS ==='],
                       flatten(list(analysis ORDER BY ticker)),
                       ['', '=== 30-DAY FORECAST ==='], list(forecast ORDER BY ticker),
                       CASE WHEN count(message) > 0 THEN ['', '🚨 ALERTS:'] END,
                       list(message ORDER BY ticker)) AS items
    FROM watchlists LEFT JOIN entries USING (report_id) GROUP BY report_id
)
SELECT report_id, array_to_string(items, chr(10)) || chr(10) AS body_text,
       concat_ws(chr(10), '<!DOCTYPE html>', '<html lang="en">', '<head>', '<meta charset="utf-8">',
                 '<title>Stock Report 2025-03-08 00:05 EET</title>',
                 '<style>body { font: 1rem system-ui; '
                     || 'max-width: 60rem; margin: 2rem auto }</style>',
                 '</head>', '<body>', '<h1>Stock Report — 2025-03-08 00:05 EET</h1>',
                 '<pre>'
                     || body_text.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                     || '</pre>',
                 '</body>', '</html>', '') AS body_html
FROM itemised
