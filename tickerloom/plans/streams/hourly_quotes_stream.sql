-- uses: hourly_quotes
SELECT * FROM hourly_quotes
