-- uses: price_monitor_run, envelopes
WITH shown AS (
    SELECT *, printf('%+.2f', round(move_pct::VARCHAR::DECIMAL(38, 8), 2)::DOUBLE) AS moved,
           printf('%,.4f', old_price) AS old_text, printf('%,.4f', new_price) AS new_text,
           'PRICE ALERT: ' || ticker || ' ' || moved || '%' AS body_text
    FROM price_monitor_run JOIN envelopes USING (report_id)
)
SELECT report_id, seq, ticker, sender, to_line,
       CASE WHEN move_pct > 0 THEN '📈 ' ELSE '📉 ' END || body_text AS subject, body_text,
       '<html><body><h2>🚨 PRICE ALERT — '
           || ticker.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
           || '</h2><p>Moved <strong>' || moved
           || '%</strong></p><table border=''1''><tr><td>Previous</td><td>$'
           || old_text || '</td></tr><tr><td>Current</td><td>$' || new_text
           || '</td></tr></table></body></html>' AS body_html,
       sha256(concat_ws(':', 'price-alert', report_id, seq)) AS message_key
FROM shown
