"""Queries that run each streaming job from the start of its feed through all available data."""

from pyspark.sql import DataFrame, SparkSession
from tickerloom.sources.inputs import Inputs
from tickerloom.streaming.alerts import PriceAlerts, PriceMonitor
from tickerloom.streaming.bars import BarIngest
from tickerloom.streaming.news import NewHeadlines, SentimentAlertLog
from tickerloom.streaming.quotes import HourlyQuotes, LiveIndicators, LivePriceBoard
from tickerloom.streaming.refresh import ReportRefresh
from tickerloom.workspace import new_scratch_path


def price_monitor_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly monitor for subscribed watchlists, queue emails and return the alerts."""
    monitor = PriceMonitor(
        Inputs(spark, data_dir), new_scratch_path(spark, "price-monitor")
    )
    monitor.catch_up()
    monitor.finish()
    return monitor.result()


def price_alerts_stream(
    spark: SparkSession, data_dir: str, threshold: float = 2
) -> DataFrame:
    """Find price changes of at least ``threshold`` percent as quotes arrive."""
    scratch_dir = new_scratch_path(spark, "price-alerts")
    return PriceAlerts(Inputs(spark, data_dir), scratch_dir, threshold).catch_up()


def hourly_quotes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample quotes to one observation per ticker and hour."""
    return HourlyQuotes(
        Inputs(spark, data_dir), new_scratch_path(spark, "hourly-quotes")
    ).catch_up()


def live_price_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price, change and direction arrow for each watched ticker."""
    return LivePriceBoard(
        Inputs(spark, data_dir), new_scratch_path(spark, "price-board")
    ).catch_up()


def live_indicators_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's current intraday RSI, MACD and Bollinger bands."""
    return LiveIndicators(
        Inputs(spark, data_dir), new_scratch_path(spark, "indicators")
    ).catch_up()


def report_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched ticker's report metrics for every hourly refresh."""
    return ReportRefresh(
        Inputs(spark, data_dir), new_scratch_path(spark, "refreshes")
    ).catch_up()


def sentiment_alert_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of news fetches with strongly negative sentiment."""
    return SentimentAlertLog(
        Inputs(spark, data_dir), new_scratch_path(spark, "news-log")
    ).catch_up()


def new_headlines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping news fetches, emitting and scoring each story once per ticker."""
    return NewHeadlines(
        Inputs(spark, data_dir), new_scratch_path(spark, "headlines")
    ).catch_up()
