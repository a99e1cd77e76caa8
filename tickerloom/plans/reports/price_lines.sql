-- uses: newest_quotes
SELECT ticker,
       ticker || repeat(' ', 8 - length(ticker)) || '  ' ||
       CASE WHEN price <> 0
            THEN printf('$%,10.2f  %s %+6.2f%%', round(price::VARCHAR::DECIMAL(38, 8), 2)::DOUBLE,
                        arrow, change_pct)
            ELSE 'N/A' END AS line_text
FROM newest_quotes
