-- The history with each bar's place n in its ticker.
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts) AS n FROM bar_history
