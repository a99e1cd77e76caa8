-- uses: history_load
SELECT * FROM history_load WHERE ts < TIMESTAMP '2025-03-07'
