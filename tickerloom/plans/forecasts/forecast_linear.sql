-- uses: forecast_calendar
WITH elapsed AS (
    SELECT *, epoch(ds - min(ds) OVER (PARTITION BY ticker)) / 86400 AS x FROM forecast_calendar
), fits AS (
    SELECT ticker, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM elapsed GROUP BY ticker
)
SELECT ticker, ds, days_ahead > 0 AS is_future, intercept + slope * x AS yhat,
       slope AS slope_per_day
FROM elapsed JOIN fits USING (ticker)
