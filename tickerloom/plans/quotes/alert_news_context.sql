-- uses: price_alerts, fetch_scores
SELECT alert.ticker, seq, quote_ts, move_pct, fetch_id, score,
       coalesce(sentiment, 'Neutral') AS sentiment, lead_title
FROM price_alerts alert
LEFT JOIN fetch_scores news ON news.ticker = alert.ticker AND fetched_at <= quote_ts
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY fetched_at DESC, fetch_id DESC) = 1
