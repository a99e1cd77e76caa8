-- uses: linear_targets
SELECT *, printf('• %s → $%.2f', ticker,
                 round(forecast_price::VARCHAR::DECIMAL(38, 8), 2)::DOUBLE) AS line_text
FROM linear_targets
