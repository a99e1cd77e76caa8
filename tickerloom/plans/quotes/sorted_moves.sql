-- All move sizes of each ticker, among which the estimated quantiles must stand.
-- uses: observed = resolved_quotes, price_moves
SELECT ticker, list(abs(move_pct) ORDER BY abs(move_pct)) AS sizes FROM price_moves GROUP BY ticker
