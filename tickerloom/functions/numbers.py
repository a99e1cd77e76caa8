"""Percentages, quantiles, rounding and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_FLOAT_PRECISION = 8


def percent_change(old: Column, new: Column) -> Column:
    """Return the percent change from ``old`` to ``new``, or null if ``old`` is 0."""
    return F.try_divide(new - old, old) * 100


def round_half_up(value: Column, places: int) -> Column:
    """Round to ``places`` decimal places, with ties away from zero and no negative zero.

    Most quoted prices already have the target precision. They skip Spark's decimal conversion,
    which costs more than reading the row.
    """
    scale = 10.0**places
    is_rounded = F.rint(value * scale) / scale == value
    return F.when(is_rounded, value + 0.0).otherwise(F.round(value, places))


def format_decimal(
    value: Column | str, places: int, *, signed: bool = False, grouped: bool = False
) -> Column:
    """Format a number for reports, using "N/A" for null.

    Floating-point error is rounded off first, so a mean that should be exactly 1.005 is formatted
    as 1.01 regardless of summation order.
    """
    flags = ("+" if signed else "") + ("," if grouped else "")
    rounded = F.round(F.round(value, _FLOAT_PRECISION), places) + 0.0
    formatted = F.format_string(f"%{flags}.{places}f", rounded)
    return F.when(F.isnull(value), NOT_AVAILABLE).otherwise(formatted)


def approx_quantiles(column: str, accuracy: int = 5_000) -> list[Column]:
    """Build p50, p90 and p99 aggregates from one mergeable sketch, with rank error 1 / accuracy."""
    estimates = F.percentile_approx(column, list(QUANTILES.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
