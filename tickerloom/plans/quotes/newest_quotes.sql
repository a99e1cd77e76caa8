-- uses: resolved_quotes
SELECT * FROM resolved_quotes
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY quote_ts DESC, seq DESC) = 1
