-- The daily run's figures, apart from the price that its fitted model forecasts.
-- uses: bar_history = history_load, ticker_report, watchlist_tickers, linear_targets
SELECT report_id, figures.* EXCLUDE (arrow, forecast_price), forecast_ts
FROM watchlist_tickers JOIN ticker_report figures USING (ticker)
LEFT JOIN linear_targets USING (ticker)
