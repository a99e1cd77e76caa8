"""Queries and data quality checks over the stored bar history."""

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.indicators import DEFAULT_SETTINGS, IndicatorSettings
from tickerloom.functions.numbers import QUANTILES, approx_quantiles
from tickerloom.functions.text import exchange_code
from tickerloom.functions.times import extract_date, day_start, timestamp_ntz_literal
from tickerloom.operators.ingest import get_valid_bars
from tickerloom.operators.series import (
    Series,
    WholeSeries,
    apply_over_bars,
    apply_per_series,
)
from tickerloom.operators.skew import HotKeys
from tickerloom.schemas import BAR_KEY, BAR_VALUE_COLUMNS, CLOSE_COLUMNS

BARS_IN_RANGE_SQL = """
    SELECT * FROM {history}
    WHERE ticker = :ticker AND ts >= :range_start AND ts < :range_end
"""

# Matches comments, quoted text, the table placeholder and single braces in user-supplied SQL.
_SQL_TOKEN_PATTERN = r"""--[^\n]*|/\*.*?\*/|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|\{history\}|[{}]"""
_MAX_SAFE_INTEGER = 2**53 - 1


def summarize_tickers(bars: DataFrame) -> DataFrame:
    """Return the bar count, average volume and latest bar for each ticker."""
    return bars.groupBy("ticker").agg(
        F.count("*").alias("bars"),
        F.avg("volume").alias("avg_volume"),
        F.max("ts").alias("ts"),
        *(F.max_by(name, "ts").alias(name) for name in BAR_VALUE_COLUMNS),
    )


def latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each ticker."""
    return summarize_tickers(bars).select(*BAR_KEY, *BAR_VALUE_COLUMNS)


def compute_average_volume(bars: DataFrame) -> DataFrame:
    """Compute each ticker's average volume and the ratio of its latest volume to that average."""
    return summarize_tickers(bars).selectExpr(
        "ticker",
        "bars",
        "avg_volume",
        "volume AS latest_volume",
        "try_divide(volume, avg_volume) AS volume_ratio",
    )


def estimate_volume_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate volume quantiles per exchange and month. Each estimate is an observed volume.

    The sketch stores doubles, so estimates too large to represent exactly are mapped back to an
    original volume.
    """
    month = F.trunc(extract_date("ts"), "month").alias("month_start")
    key = F.struct(exchange_code().alias("exchange_code"), month)
    volumes = bars.select(key.alias("key"), "volume")
    estimates = volumes.groupBy("key").agg(
        F.count("*").alias("bars"),
        F.max("volume").alias("max_volume"),
        *approx_quantiles("volume"),
    )
    large_volumes = (
        volumes.filter(~F.col("volume").between(-_MAX_SAFE_INTEGER, _MAX_SAFE_INTEGER))
        .groupBy("key", F.expr("double(volume) AS rounded"))
        .agg(F.min("volume").alias("volume"))
    )
    quantile_exprs = (
        F.expr(
            f"coalesce(min(IF(rounded = double({name}), volume, NULL)), min({name})) AS {name}"
        )
        for name in QUANTILES
    )
    monthly = (
        estimates.join(large_volumes, "key", "left")
        .groupBy("key", "bars", "max_volume")
        .agg(*quantile_exprs)
    )
    return monthly.select("key.*", "bars", "max_volume", *QUANTILES)


def query_history(
    history: DataFrame, query: str, parameters: Mapping[str, object]
) -> DataFrame:
    """Run user-supplied SQL, where ``{history}`` is the table and ``:name`` is a named parameter.

    Parameters are bound as values and never interpolated into the query text.
    """

    def escape_braces(match: re.Match) -> str:
        return (
            match[0] if match[0] == "{history}" else re.sub("([{}])", r"\1\1", match[0])
        )

    template = re.sub(_SQL_TOKEN_PATTERN, escape_braces, query, flags=re.DOTALL)
    values = {
        name: timestamp_ntz_literal(value) if isinstance(value, datetime) else value
        for name, value in parameters.items()
    }
    return history.sparkSession.sql(template, args=values, history=history)


def get_bars_in_range(
    history: DataFrame, ticker: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one ticker's bars in ``[start, end)``, numbered in timestamp order."""
    parameters = {"ticker": ticker, "range_start": start, "range_end": end}
    bars = query_history(history, BARS_IN_RANGE_SQL, parameters)
    return apply_per_series(
        bars, ["ts"], lambda rows, series: series.numbered(rows, "bar_no")
    )


def check_history_readiness(
    history: DataFrame,
    tickers: DataFrame,
    min_forecast_bars: int = 30,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check whether each ticker has enough bars for indicators, bands and a forecast."""
    history_stats = history.groupBy("ticker").agg(
        F.count("*").alias("bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    required_bars = {
        "has_indicators": settings.rsi_length,
        "has_bands": settings.band_length,
        "has_forecast": min_forecast_bars,
    }
    bar_counts = tickers.join(history_stats, "ticker", "left").fillna({"bars": 0})
    return bar_counts.withColumns(
        {name: F.col("bars") >= min_bars for name, min_bars in required_bars.items()}
    )


def get_valid_closes(bars: DataFrame) -> DataFrame:
    """Return closes that are positive and within their bar's low-high range."""
    is_valid = "close_price > 0 AND close_price BETWEEN low_price AND high_price"
    return bars.filter(is_valid).select(*CLOSE_COLUMNS)


def suspect_bars(history: DataFrame, spike_factor: float = 10) -> DataFrame:
    """Find stored bars that are likely invalid and would distort any indicator that includes them.

    A bar is a spike if its close is over ``spike_factor`` times above or below both adjacent closes.
    A missing or non-positive adjacent close falls back to one two rows away, so the latest bar is
    compared with the two before it.
    """

    def with_adjacent_closes(rows: DataFrame, series: WholeSeries) -> DataFrame:
        closes = {
            offset: F.lead("close_price", offset).over(series.window)
            for offset in (-2, -1, 1, 2)
        }
        valid = {offset: F.when(close > 0, close) for offset, close in closes.items()}
        peers = (
            F.coalesce(valid[side], valid[2 * side], valid[-2 * side])
            for side in (-1, 1)
        )
        return rows.withColumns(
            {
                "close_before": closes[-1],
                "close_after": closes[1],
                "peers": F.array(*peers),
            }
        )

    is_spike = f"close_price > {spike_factor} * array_max(peers) OR close_price * {spike_factor} < array_min(peers)"
    checks = {
        "not_positive": "least(open_price, high_price, low_price, close_price) <= 0",
        "close_outside_range": "close_price NOT BETWEEN low_price AND high_price",
        "spike": is_spike,
    }
    findings = F.concat_ws(
        ",", *(F.when(F.expr(check), name) for name, check in checks.items())
    )
    return (
        apply_over_bars(history.drop("volume"), with_adjacent_closes, before=2, after=2)
        .select(
            *BAR_KEY,
            "close_before",
            "close_price",
            "close_after",
            findings.alias("findings"),
        )
        .filter("findings != ''")
    )


def history_gaps(history: DataFrame, feed: DataFrame, max_days: int = 7) -> DataFrame:
    """Find gaps longer than ``max_days`` between stored bars and count the feed's bars in each.

    Stored and feed timestamps are numbered in a single sequence, so the count follows from the row
    numbers at a gap's boundaries, avoiding a range join. Only a day's first and last stored bars
    can be boundaries, so the others are dropped first.
    """

    def find_gaps(rows: DataFrame, series: Series) -> DataFrame:
        time_bucket = F.when(F.col("is_stored"), day_start("ts")).otherwise(F.col("ts"))
        timestamps = (
            series.gathered(rows)
            .groupBy("ticker", "is_stored", time_bucket)
            .agg(F.array_distinct(F.array(F.min("ts"), F.max("ts"))).alias("ends"))
            .select("ticker", "is_stored", F.explode("ends").alias("ts"))
            .groupBy(*BAR_KEY)
            .agg(F.max("is_stored").alias("is_stored"))
        )
        stored = series.numbered(series.settled(timestamps), "place").filter(
            "is_stored"
        )
        boundary_series = WholeSeries(("ticker",), ("ts",))
        return boundary_series.with_previous(
            stored, "before", F.struct("ts", "place")
        ).selectExpr(
            "ticker",
            "before.ts AS gap_start",
            "ts AS gap_end",
            "datediff(date(ts), date(before.ts)) AS gap_days",
            "place - before.place - 1 AS refill_bars",
        )

    timeline = history.selectExpr(*BAR_KEY, "true AS is_stored").unionByName(
        get_valid_bars(feed).selectExpr(*BAR_KEY, "false AS is_stored")
    )
    hot_keys = HotKeys.among(history, feed)
    return apply_per_series(timeline, ["ts"], find_gaps, hot=hot_keys).filter(
        F.col("gap_days") > max_days
    )
