"""Select the latest rows per group before the shuffle so that skewed groups cannot overload a task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.times import extract_date, day_start, timestamp_ntz_literal
from tickerloom.operators.series import Series, WholeSeries, apply_per_series


def newest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order`` in each group. Supports streaming."""
    grouped = rows.groupBy(*keys)
    value_columns = [name for name in rows.columns if name not in keys]
    if len(order) == 1:
        # Without a struct, Spark can use hash aggregation for numeric columns and avoid a sort.
        latest_df = grouped.agg(
            *(F.max_by(name, *order).alias(name) for name in value_columns)
        )
    else:
        latest_row = F.max_by(F.struct(*value_columns), F.struct(*order)).alias(
            "_winner"
        )
        latest_df = grouped.agg(latest_row).select(*keys, "_winner.*")
    return latest_df.select(*rows.columns)


def _with_recency_rank(rows: DataFrame, series: Series) -> DataFrame:
    """Add ``recency``: 1 on the last row of a series, 2 on the one before, and so on."""
    counted_df = series.with_totals(rows, _rows=F.count("*"))
    numbered_df = series.numbered(counted_df, "_no")
    return numbered_df.withColumn("recency", F.expr("_rows - _no + 1")).drop(
        "_rows", "_no"
    )


def with_day_end_flag(rows: DataFrame, series: WholeSeries) -> DataFrame:
    """Add ``ends_day``, which is true on a ticker's last bar of each date."""
    next_bar_date = F.lead(extract_date("ts")).over(series.window)
    return rows.withColumn("ends_day", ~next_bar_date.eqNullSafe(extract_date("ts")))


def get_latest_bars(
    bars: DataFrame, max_bars: int = 30, order: str = "ts"
) -> DataFrame:
    """Return each ticker's latest bars with their ``recency`` rank, where 1 is the most recent.

    Up to ``windowGroupLimitThreshold``, Spark pushes the limit down into each scan task. Longer
    lookbacks are ranked with ``apply_per_series`` instead.
    """
    conf = bars.sparkSession.conf
    if max_bars <= int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        recency_window = Window.partitionBy("ticker").orderBy(F.desc(order))
        ranked_df = bars.withColumn("recency", F.row_number().over(recency_window))
    else:
        ranked_df = apply_per_series(bars, [order], _with_recency_rank)
    recency = F.col("recency")
    return ranked_df.filter(recency <= max_bars).withColumn(
        "recency", recency.cast("int")
    )


def get_bars_since(bars: DataFrame, start: Column, lookback: int) -> DataFrame:
    """Return the bars from ``start`` onward, plus each ticker's last ``lookback`` bars before it."""
    is_before_start = F.col("ts") < start
    lookback_bars = get_latest_bars(bars.filter(is_before_start), lookback).drop(
        "recency"
    )
    return lookback_bars.unionByName(bars.filter(~is_before_start))


def get_first_day_start(rows: DataFrame, time_column: str) -> Column:
    """Return the start of the earliest day in ``time_column`` as a literal to filter other tables."""
    (midnight,) = (
        rows.agg(F.min(time_column).alias(time_column))
        .select(day_start(time_column))
        .first()
    )
    return timestamp_ntz_literal(midnight)
