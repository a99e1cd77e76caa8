"""Load auditing, lookups and data quality checks for the bar history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.forecasting.models import ADDITIVE
from tickerloom.jobs.export import export_series
from tickerloom.jobs.readjustment import readjust_history
from tickerloom.operators import history, ingest
from tickerloom.operators.ranking import get_latest_bars
from tickerloom.operators.skew import TickerScope, skew_join
from tickerloom.operators.watchlists import get_watched_tickers
from tickerloom.sources.database import HistoryDatabase
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import Published
from tickerloom.workspace import new_scratch_path


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and report the outcome of all downloaded rows, per run and ticker."""
    inputs = Inputs(spark, data_dir)
    return ingest.load_audit(inputs.feed, inputs.history)


def history_range_query(
    spark: SparkSession,
    data_dir: str,
    ticker: str | None = None,
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """Return a ticker's bars in a time range, using the first default ticker if none is given."""
    inputs = Inputs(spark, data_dir)
    if ticker is None:
        (ticker,) = inputs.defaults.agg(F.min_by("ticker", "pos")).first()
    return history.get_bars_in_range(inputs.history, ticker, start, end)


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored bar for each ticker."""
    return history.latest_bars(Inputs(spark, data_dir).history)


def recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 bars for each ticker, matching the report's lookback window."""
    return get_latest_bars(Inputs(spark, data_dir).history, 30)


def average_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's average volume and compare its latest volume against it."""
    return history.compute_average_volume(Inputs(spark, data_dir).history)


def volume_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily volume quantiles per exchange and month."""
    return history.estimate_volume_quantiles(Inputs(spark, data_dir).history)


def history_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each downloaded ticker has enough stored bars for indicators and a forecast."""
    inputs = Inputs(spark, data_dir)
    return history.check_history_readiness(
        inputs.history, ingest.get_fetched_tickers(inputs.feed)
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over a week, which indicators silently span, and the bars to backfill them."""
    inputs = Inputs(spark, data_dir)
    return history.history_gaps(inputs.history, inputs.feed)


def suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars with a zero price, a close outside the high-low range or a one-bar spike."""
    return history.suspect_bars(Inputs(spark, data_dir).history)


def ordered_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history as closing price time series, sorted by ticker and timestamp."""
    export_table = Published(spark, new_scratch_path(spark, "series-export"))
    return export_series(Inputs(spark, data_dir).history, export_table)
