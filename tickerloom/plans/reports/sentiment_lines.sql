-- uses: ticker_sentiment
SELECT ticker,
       printf('• %s: %s %s | Score: %s', ticker, sentiment,
              CASE sentiment WHEN 'Positive' THEN '😊' WHEN 'Negative' THEN '😟' ELSE '😐' END,
              coalesce(printf('%.2f', round(score::VARCHAR::DECIMAL(38, 8), 2)::DOUBLE), 'N/A'))
           AS line_text
FROM ticker_sentiment
