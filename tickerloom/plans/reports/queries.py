"""Queries for report metrics, stored pages, emails and the dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.forecasting.forecasts import forecast_targets
from tickerloom.forecasting.models import LINEAR, Model
from tickerloom.forecasting.trend_fit import require_fitted
from tickerloom.jobs.dashboard import Dashboard
from tickerloom.jobs.models import publish_tone_model, load_tone_scorer
from tickerloom.jobs.payloads import run_from_responses
from tickerloom.operators.indicators import technical_snapshot
from tickerloom.operators.ingest import get_fetched_tickers
from tickerloom.operators.quotes import get_latest_quotes, with_direction_arrow
from tickerloom.operators.sentiment import (
    format_alert_message,
    make_lexicon_scorer,
    ticker_sentiment,
)
from tickerloom.reporting import lines
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import Published
from tickerloom.workspace import new_scratch_path


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ticker's latest quote as a line in the live price section."""
    board_df = with_direction_arrow(get_latest_quotes(Inputs(spark, data_dir).quotes))
    return board_df.select("ticker", lines.format_price_line().alias("line_text"))


def sentiment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ticker's sentiment label and score as a report line."""
    inputs = Inputs(spark, data_dir)
    sentiment_df = ticker_sentiment(inputs.news, inputs.lexicon)
    return sentiment_df.select(
        "ticker", lines.format_sentiment_line().alias("line_text")
    )


def technical_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ticker's technical snapshot as two lines, or an insufficient-data notice."""
    snapshot_df = technical_snapshot(Inputs(spark, data_dir).history)
    return snapshot_df.select(
        "ticker", lines.format_technical_lines().alias("line_text")
    )
