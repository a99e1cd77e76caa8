"""Classify indicator values and sentiment scores into signal labels.

All comparisons allow for floating-point error, so a value on a threshold gets the same label
regardless of how the data is partitioned.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.numbers import percent_change

PRICE_TOLERANCE = 1e-6


def intraday_return() -> Column:
    """Return a bar's open-to-close percent change, or 0 if it opened at 0."""
    return F.coalesce(
        percent_change(F.col("open_price"), F.col("close_price")), F.lit(0.0)
    )


def rsi_zone(rsi: Column, high: float = 70, low: float = 30) -> Column:
    """Classify RSI as overbought, oversold or neutral at six decimal places; null if RSI is null."""
    tolerance = 5e-7
    return (
        F.when(rsi >= high + tolerance, "overbought")
        .when(rsi < low - tolerance, "oversold")
        .when(rsi.isNotNull(), "neutral")
    )


def band_side(price: Column) -> Column:
    """Return "above" or "below" for a price outside the row's Bollinger bands, otherwise null."""
    is_above = price - F.col("upper_band") > PRICE_TOLERANCE
    is_below = F.col("lower_band") - price > PRICE_TOLERANCE
    return F.when(is_above, "above").when(is_below, "below")


def macd_side() -> Column:
    """Return 1 if MACD is above its signal line, -1 if below, or null if within tolerance."""
    macd_histogram = F.col("macd") - F.col("macd_signal")
    return F.when(macd_histogram > PRICE_TOLERANCE, 1).when(
        macd_histogram < -PRICE_TOLERANCE, -1
    )


def sentiment_label(score: Column | str, threshold: float = 0.15) -> Column:
    """Label a score Positive or Negative beyond the threshold, or Neutral if within it or null."""
    rounded_score = F.round(score, 9)
    return (
        F.when(rounded_score > threshold, "Positive")
        .when(rounded_score < -threshold, "Negative")
        .otherwise("Neutral")
    )
