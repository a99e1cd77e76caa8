"""RSI, MACD, Bollinger bands and moving averages.

The ``with_*`` transforms add columns over any ordered series and can be composed within a single
shuffle. The remaining functions apply these transforms to a table of bars.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.indicators import (
    DEFAULT_SETTINGS,
    IndicatorSettings,
    bands,
    macd_means,
    latest_moments,
    latest_rsi,
    relative_strength_index,
)
from tickerloom.functions.signals import intraday_return, rsi_zone
from tickerloom.operators.ranking import get_latest_bars
from tickerloom.operators.series import (
    Series,
    WholeSeries,
    apply_over_bars,
    apply_per_series,
)
from tickerloom.operators.smoothing import ExponentialMean, with_exponential_means
from tickerloom.operators.trailing import (
    MAX_LAG_COLUMNS,
    total,
    get_lag_column_names,
    with_lag_columns,
)
from tickerloom.schemas import BAND_COLUMNS, BAR_KEY, CLOSE_COLUMNS, INDICATOR_COLUMNS


def with_changes(rows: DataFrame, series: WholeSeries) -> DataFrame:
    """Add ``close_change``, ``gain`` and ``loss``. Gain and loss are 0 on the first row."""
    changes = rows.withColumn(
        "close_change", F.col("close_price") - F.lag("close_price").over(series.window)
    )
    return changes.selectExpr(
        "*",
        "IF(close_change > 0, close_change, 0D) AS gain",
        "IF(close_change < 0, -close_change, 0D) AS loss",
    )


def with_rsi(
    rows: DataFrame, series: WholeSeries, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``rsi``, ``rsi_zone`` and the simple moving averages ``avg_gain`` and ``avg_loss``."""
    length = settings.rsi_length
    *closes, oldest = get_lag_column_names("close_price", length)
    # The first row of a series has no previous close, so its change is treated as zero.
    close_pairs = list(pairwise([*closes, f"nanvl({oldest}, {closes[-1]})"]))
    doubled_gains = total(
        [f"abs({new} - {old}) + ({new} - {old})" for new, old in close_pairs]
    )
    doubled_losses = total(
        [f"abs({new} - {old}) - ({new} - {old})" for new, old in close_pairs]
    )
    return (
        with_lag_columns(rows, series, "close_price", length)
        .selectExpr(
            *rows.columns,
            f"nanvl({doubled_gains} / {2 * length}, NULL) AS avg_gain",
            f"nanvl({doubled_losses} / {2 * length}, NULL) AS avg_loss",
        )
        .withColumn(
            "rsi", relative_strength_index(F.col("avg_gain"), F.col("avg_loss"))
        )
        .withColumn("rsi_zone", rsi_zone(F.col("rsi")))
    )


def with_moments(
    rows: DataFrame, series: WholeSeries, column: str, length: int
) -> DataFrame:
    """Add the column's ``moving_mean`` and its sample standard deviation ``moving_std``.

    Short windows sum deviations from the current value, which keeps the sums small and is exact
    for constant values. Long windows use Spark window frames.
    """
    if length > MAX_LAG_COLUMNS:
        frame = series.trailing(length)
        value = F.col(column).cast("double")
        is_full = F.count(value).over(frame) == length
        mean, std = (
            F.when(is_full, agg_fn(value).over(frame))
            for agg_fn in (F.avg, F.stddev_samp)
        )
        return rows.withColumns({"moving_mean": mean, "moving_std": std})
    lag_columns = get_lag_column_names(column, length - 1)
    deltas = [f"({name} - {lag_columns[0]})" for name in lag_columns]
    sum_deltas = total(deltas)
    sum_squares = total([f"{delta} * {delta}" for delta in deltas])
    variance = (
        f"try_divide({sum_squares} - pow({sum_deltas}, 2) / {length}, {length - 1})"
    )
    return with_lag_columns(rows, series, column, length - 1).selectExpr(
        *rows.columns,
        f"nanvl({lag_columns[0]} + {sum_deltas} / {length}, NULL) AS moving_mean",
        f"nanvl(sqrt({variance}), NULL) AS moving_std",
    )


def with_bands(
    rows: DataFrame, series: WholeSeries, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``close_std`` and the three Bollinger bands."""
    return (
        with_moments(rows, series, "close_price", settings.band_length)
        .withColumns(
            bands(F.col("moving_mean"), F.col("moving_std"), settings.band_width)
        )
        .withColumnRenamed("moving_std", "close_std")
        .drop("moving_mean")
    )


def with_rsi_and_bands(
    rows: DataFrame, series: WholeSeries, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add RSI and Bollinger bands from a shared set of lagged closes."""
    lagged = with_lag_columns(rows, series, "close_price", settings.window_reach)
    indicators = with_bands(with_rsi(lagged, series, settings), series, settings)
    return indicators.drop(*get_lag_column_names("close_price", settings.window_reach))


def with_macd(
    rows: DataFrame,
    series: Series,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
    resume: Sequence[Column] = (),
) -> DataFrame:
    """Add ``ema_fast``, ``ema_slow``, ``macd`` and ``macd_signal``. No warm-up period is needed."""
    ema_specs = (
        ExponentialMean("ema_fast", settings.fast_span, of="close_price"),
        ExponentialMean("ema_slow", settings.slow_span, of="close_price"),
        ExponentialMean(
            "macd_signal", settings.signal_span, of="ema_fast", minus="ema_slow"
        ),
    )
    smoothed = with_exponential_means(rows, series, ema_specs, resume)
    return smoothed.withColumn("macd", F.expr("ema_fast - ema_slow"))


def with_indicators(
    rows: DataFrame, series: Series, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add RSI, Bollinger bands and MACD."""
    transform = partial(with_rsi_and_bands, settings=settings)
    windowed = series.sliding(rows, transform, settings.window_reach)
    windowed = windowed.drop("avg_gain", "avg_loss", "rsi_zone")
    return with_macd(series.settled(windowed), series, settings)


def with_next_close(rows: DataFrame, series: Series) -> DataFrame:
    """Add ``next_close``, which is null on the last row of a series."""

    def add_next_close(block: DataFrame, block_series: WholeSeries) -> DataFrame:
        return block.withColumn(
            "next_close", F.lead("close_price").over(block_series.window)
        )

    return series.settled(series.sliding(rows, add_next_close, before=0, after=1))


def with_latest_indicators(
    rows: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add RSI, MACD and Bollinger bands from each row's recent ``closes`` and MACD ``means``."""
    indicator_columns = {
        "rsi": latest_rsi("closes", settings.rsi_length),
        "macd": F.expr("means.fast - means.slow"),
        "macd_signal": F.col("means.signal"),
        **bands(
            F.col("_moments.mean"), F.col("_moments.deviation"), settings.band_width
        ),
    }
    moments = latest_moments("closes", settings.band_length)
    return (
        rows.withColumn("_moments", moments)
        .withColumns(indicator_columns)
        .drop("_moments")
    )


def compute_price_changes(bars: DataFrame) -> DataFrame:
    """Compute each bar's change from the previous close, its gain and loss, and intraday return."""
    returns = bars.select(*CLOSE_COLUMNS, intraday_return().alias("intraday_pct"))
    changes = apply_over_bars(returns, with_changes, before=1)
    return changes.select(*BAR_KEY, "close_change", "gain", "loss", "intraday_pct")


def rsi_series(
    bars: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each bar's relative strength index and its zone, using simple moving averages."""
    indicators = apply_over_bars(
        bars.select(*CLOSE_COLUMNS),
        partial(with_rsi, settings=settings),
        settings.rsi_length,
    )
    return indicators.select(*BAR_KEY, "avg_gain", "avg_loss", "rsi", "rsi_zone")


def compute_bollinger_bands(
    bars: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the moving standard deviation and Bollinger bands for each bar."""
    indicators = apply_over_bars(
        bars.select(*CLOSE_COLUMNS),
        partial(with_bands, settings=settings),
        settings.window_reach,
    )
    return indicators.select(*BAR_KEY, "close_std", *BAND_COLUMNS)


def macd_series(
    bars: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the fast and slow EMAs, MACD line and signal line for each bar."""
    indicators = apply_per_series(
        bars.select(*CLOSE_COLUMNS), ["ts"], partial(with_macd, settings=settings)
    )
    return indicators.select(*BAR_KEY, "ema_fast", "ema_slow", "macd", "macd_signal")


def compute_indicator_series(
    closes: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add all indicators to every bar."""
    return apply_per_series(closes, ["ts"], partial(with_indicators, settings=settings))


def compute_moving_averages(
    bars: DataFrame, column: str, length: int = 20
) -> DataFrame:
    """Compute the moving average, moving standard deviation and EMA of any numeric bar column."""

    def with_averages(rows: DataFrame, series: Series) -> DataFrame:
        add_moments = partial(with_moments, column="value", length=length)
        windowed = series.settled(series.sliding(rows, add_moments, length - 1))
        ema_spec = ExponentialMean("exp_mean", length, of="value")
        return with_exponential_means(windowed, series, [ema_spec])

    averages = apply_per_series(
        bars.select(*BAR_KEY, F.col(column).alias("value")), ["ts"], with_averages
    )
    return averages.select(*BAR_KEY, "moving_mean", "moving_std", "exp_mean")


def chart_series(
    bars: DataFrame, lookback: int = 90, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each ticker's latest bars with bands and RSI. Warm-up restarts in the lookback window."""
    series = WholeSeries(("ticker",), ("ts",))
    recent_bars = get_latest_bars(bars.select(*CLOSE_COLUMNS), lookback)
    recent_bars = recent_bars.withColumn("bar_no", F.row_number().over(series.window))
    return with_bands(with_rsi(recent_bars, series, settings), series, settings).select(
        *BAR_KEY, "bar_no", "close_price", "upper_band", "lower_band", "rsi", "rsi_zone"
    )


def technical_snapshot(
    bars: DataFrame, lookback: int = 30, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each ticker's latest bar with indicators computed over the lookback window only.

    If a ticker has too few bars for RSI, ``sufficient`` is false and its metrics are null.
    """
    metric_columns = ("close_price", "volume", "intraday_pct")
    recent_bars = get_latest_bars(
        bars.select(*CLOSE_COLUMNS, "open_price", "volume"), lookback
    )
    bar = F.struct(
        "ts", "close_price", "volume", intraday_return().alias("intraday_pct")
    )
    snapshots = (
        recent_bars.groupBy("ticker")
        .agg(F.sort_array(F.collect_list(bar)).alias("cut"))
        .selectExpr(
            "ticker", "cut.close_price AS closes", "element_at(cut, -1) AS newest"
        )
        .select(
            "ticker",
            "closes",
            "newest.*",
            macd_means("closes", settings).alias("means"),
        )
    )
    is_sufficient = f"size(closes) >= {settings.rsi_length}"
    return with_latest_indicators(snapshots, settings).selectExpr(
        *BAR_KEY,
        "size(closes) AS bars",
        f"{is_sufficient} AS sufficient",
        *(
            f"IF({is_sufficient}, {name}, NULL) AS {name}"
            for name in (*metric_columns, *INDICATOR_COLUMNS)
        ),
    )
