-- uses: observed = resolved_quotes, price_moves
SELECT * FROM price_moves WHERE abs(move_pct) >= 2
