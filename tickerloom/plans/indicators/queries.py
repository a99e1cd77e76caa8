"""Technical indicators over the stored bars, and the screens and analyses that use them."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.indicator_table import indicator_table, update_indicators
from tickerloom.learning.direction import direction_cases, fit_direction_model
from tickerloom.operators import backtest, correlations, indicators, screens
from tickerloom.operators.ingest import get_first_versions
from tickerloom.operators.watchlists import get_watchlist_tickers
from tickerloom.schemas import CLOSE_COLUMNS, INDICATOR_COLUMNS
from tickerloom.sources.inputs import Inputs
from tickerloom.workspace import new_scratch_path


def technical_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close, return, volume, RSI, MACD and bands per ticker (30-bar lookback)."""
    return indicators.technical_snapshot(Inputs(spark, data_dir).history)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's price change from the previous close and from its own open."""
    return indicators.compute_price_changes(Inputs(spark, data_dir).history)


def rsi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) and its zone for each bar."""
    return indicators.rsi_series(Inputs(spark, data_dir).history)


def macd_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EMAs, MACD line and signal line for each bar."""
    return indicators.macd_series(Inputs(spark, data_dir).history)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar standard deviation and Bollinger bands for each bar."""
    return indicators.compute_bollinger_bands(Inputs(spark, data_dir).history)


def volume_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average, standard deviation and EMA of volume for each bar."""
    return indicators.compute_moving_averages(
        Inputs(spark, data_dir).history, "volume", 20
    )


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's last 90 bars with bands and RSI for the price and RSI charts."""
    return indicators.chart_series(Inputs(spark, data_dir).history)


def indicator_table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indicator table from the history, then update it incrementally from the feed."""
    inputs = Inputs(spark, data_dir)
    table = indicator_table(spark, new_scratch_path(spark, "indicators"))
    update_indicators(inputs.history, table)
    update_indicators(get_first_versions(inputs.feed), table)
    return table.read().select(*CLOSE_COLUMNS, *INDICATOR_COLUMNS)


def rsi_zone_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each contiguous overbought or oversold period, with its length and extreme value."""
    return screens.rsi_zone_spells(Inputs(spark, data_dir).history)


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars where the MACD line crosses its signal line."""
    return screens.macd_crossovers(Inputs(spark, data_dir).history)


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes outside their Bollinger bands, with the volume of each breakout."""
    return screens.find_band_breakouts(Inputs(spark, data_dir).history)


def rsi_zone_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-bar forward returns by RSI zone and year."""
    return screens.rsi_zone_forward_returns(Inputs(spark, data_dir).history)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticker signals per exchange and day."""
    return screens.market_breadth(Inputs(spark, data_dir).history)


def next_close_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic coefficients that predict a higher next close from RSI, band position and MACD."""
    return fit_direction_model(direction_cases(Inputs(spark, data_dir).history))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the return and risk of trading each ticker on its RSI, MACD or band signals."""
    return backtest.signal_backtest(Inputs(spark, data_dir).history)


def watched_pair_correlations(
    spark: SparkSession, data_dir: str, min_days: int = 20
) -> DataFrame:
    """Compute the correlation of daily returns for each pair of tickers that share a watchlist."""
    inputs = Inputs(spark, data_dir)
    tickers_df = get_watchlist_tickers(inputs.watchlists, inputs.defaults)
    return correlations.watched_pair_correlations(tickers_df, inputs.history, min_days)
