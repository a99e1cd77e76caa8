-- uses: recent_bars
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts) AS n FROM recent_bars
