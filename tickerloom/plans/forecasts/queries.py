"""30-day closing price forecasts for every ticker with at least 30 bars."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.forecasting import forecasts, trend_fit
from tickerloom.jobs.models import publish_forecasts
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import Published
from tickerloom.workspace import new_scratch_path


def price_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit trend and seasonality to each ticker's full history and return the published forecast."""
    table = Published(spark, new_scratch_path(spark, "forecasts"))
    return publish_forecasts(Inputs(spark, data_dir).history, table)


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's forecast timestamps: its bar timestamps plus 30 calendar days."""
    return forecasts.forecast_calendar(Inputs(spark, data_dir).history)


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's linear trend over its history and the next 30 days."""
    return forecasts.linear_forecast(Inputs(spark, data_dir).history)


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend, weekly and yearly components for each ticker's history and the next 30 days."""
    return forecasts.additive_forecast(Inputs(spark, data_dir).history)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's forecast and 80% interval, as modelled and widened for price drift."""
    return forecasts.forecast_intervals(Inputs(spark, data_dir).history)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute naive, linear and additive model errors on each ticker's last 30 days."""
    return forecasts.forecast_backtest(Inputs(spark, data_dir).history)


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 80% interval's coverage of held-out closes, per exchange and horizon week."""
    return forecasts.forecast_interval_coverage(Inputs(spark, data_dir).history)


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each ticker's trend changepoints using a sparsity penalty on slope changes."""
    return trend_fit.trend_changepoints(Inputs(spark, data_dir).history)
