"""Prices, alerts and feed health from the stored quotes."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import alerts, quotes
from tickerloom.operators.watchlists import get_watchlist_tickers
from tickerloom.sources.inputs import Inputs
from tickerloom.workspace import new_scratch_path


def resolved_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each polled quote to a live price, percent change and direction arrow."""
    return quotes.get_normalized_quotes(Inputs(spark, data_dir).quotes)


def price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price, change and arrow per watchlist ticker, including unquoted ones."""
    inputs = Inputs(spark, data_dir)
    tickers_df = get_watchlist_tickers(inputs.watchlists, inputs.defaults)
    board_df = quotes.price_board(tickers_df, quotes.get_latest_quotes(inputs.quotes))
    return board_df.select(
        "report_id", "ticker", "quote_ts", "price", "change_pct", "arrow"
    )


def price_alerts(spark: SparkSession, data_dir: str, threshold: float = 2) -> DataFrame:
    """Find changes of at least ``threshold`` percent between a ticker's consecutive prices."""
    return alerts.price_alerts(Inputs(spark, data_dir).quotes, threshold)


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that hourly polling would have raised per ticker at several thresholds."""
    return alerts.sweep_alert_thresholds(Inputs(spark, data_dir).quotes)


def move_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each ticker's quote-to-quote changes, for tuning alert thresholds."""
    return alerts.estimate_move_quantiles(Inputs(spark, data_dir).quotes)


def alert_news_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each price alert with the news sentiment and lead headline as of the alert time."""
    inputs = Inputs(spark, data_dir)
    return alerts.alert_news_context(
        inputs.quotes, inputs.news, inputs.lexicon, threshold=2
    )


def quote_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intraday RSI, MACD and Bollinger bands for each live price."""
    return quotes.quote_indicators(Inputs(spark, data_dir).quotes)


def quote_band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live prices outside the daily Bollinger bands available before the quote date."""
    inputs = Inputs(spark, data_dir)
    return quotes.quote_band_breaches(inputs.quotes, inputs.history)


def quote_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate, late, failed and fallback-priced quotes per ticker and day."""
    return quotes.quote_feed_health(Inputs(spark, data_dir).quotes)
