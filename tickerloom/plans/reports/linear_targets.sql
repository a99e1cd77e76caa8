-- uses: forecast_linear
SELECT ticker, max(ds) AS forecast_ts, arg_max(yhat, ds) AS forecast_price
FROM forecast_linear GROUP BY ticker
