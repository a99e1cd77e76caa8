"""Technical indicator screens and analyses over full price histories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.indicators import (
    DEFAULT_SETTINGS,
    IndicatorSettings,
    ema_alpha,
)
from tickerloom.functions.numbers import percent_change
from tickerloom.functions.signals import PRICE_TOLERANCE, band_side, macd_side
from tickerloom.functions.text import exchange_code
from tickerloom.functions.times import extract_date
from tickerloom.operators.indicators import (
    with_bands,
    with_changes,
    with_macd,
    with_rsi,
    with_rsi_and_bands,
)
from tickerloom.operators.ranking import with_day_end_flag
from tickerloom.operators.series import (
    Series,
    WholeSeries,
    apply_over_bars,
    apply_per_series,
)
from tickerloom.schemas import BAR_KEY, CLOSE_COLUMNS
from tickerloom.workspace import checkpointed


def find_band_breakouts(
    bars: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return closes outside their Bollinger bands, with the ratio of volume to its moving average."""

    def with_bands_and_avg_volume(df: DataFrame, series: WholeSeries) -> DataFrame:
        avg_volume = F.avg("volume").over(series.trailing(settings.band_length))
        return with_bands(df.withColumn("usual_volume", avg_volume), series, settings)

    return (
        apply_over_bars(
            bars.select(*CLOSE_COLUMNS, "volume"),
            with_bands_and_avg_volume,
            settings.window_reach,
        )
        .withColumn("side", band_side(F.col("close_price")))
        .filter("side IS NOT NULL")
        .withColumn("volume_ratio", F.try_divide("volume", "usual_volume"))
        .select(
            *BAR_KEY, "side", "close_price", "upper_band", "lower_band", "volume_ratio"
        )
    )


def macd_crossovers(
    bars: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the bars where the MACD line crosses its signal line.

    Bars where the two lines coincide are skipped, however many there are.
    """

    def find_crossover_candidates(df: DataFrame, series: Series) -> DataFrame:
        macd_df = with_macd(df, series, settings)
        labeled_df = macd_df.withColumn("side", macd_side()).filter("side IS NOT NULL")
        candidates = series.settled(
            labeled_df.filter(~_is_clearly_not_crossover(settings))
        )
        return series.with_previous(candidates, "side_before", F.col("side"))

    direction = "IF(side > 0, 'bullish', 'bearish') AS direction"
    return (
        apply_per_series(bars.select(*CLOSE_COLUMNS), ["ts"], find_crossover_candidates)
        .filter("side != side_before")
        .selectExpr(*BAR_KEY, direction, "close_price", "macd", "macd_signal")
    )


def _is_clearly_not_crossover(settings: IndicatorSettings) -> Column:
    """Check whether the previous MACD was on the same side of its signal, beyond rounding error.

    The previous EMAs are derived by inverting one step of the recurrence. This filters out about
    90% of bars before the shuffle that pairs each bar with the previous one.
    """

    def derive_previous_ema(ema_column: str, value_column: str, span: int) -> Column:
        alpha = ema_alpha(span)
        return F.try_divide(
            F.col(ema_column) - F.col(value_column) * alpha, F.lit(1 - alpha)
        )

    previous_histogram = (
        derive_previous_ema("ema_fast", "close_price", settings.fast_span)
        - derive_previous_ema("ema_slow", "close_price", settings.slow_span)
        - derive_previous_ema("macd_signal", "macd", settings.signal_span)
    )
    error_bound = F.expr(
        "1e-12 * (abs(close_price) + abs(ema_fast) + abs(ema_slow) + abs(macd_signal))"
    )
    return (
        previous_histogram * F.col("side") > PRICE_TOLERANCE + error_bound
    ).eqNullSafe(True)


def rsi_zone_spells(
    bars: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each ticker's streaks of consecutive overbought or oversold bars."""

    def with_zone_transitions(df: DataFrame, series: WholeSeries) -> DataFrame:
        previous_zone = F.lag("rsi_zone").over(series.window)
        return with_rsi(df, series, settings).withColumns(
            {
                "entered_at": F.when(
                    ~previous_zone.eqNullSafe(F.col("rsi_zone")), F.col("ts")
                ),
                "is_newest": F.lead("ts").over(series.window).isNull(),
            }
        )

    def aggregate_streaks(df: DataFrame, series: Series) -> DataFrame:
        non_neutral_df = (
            series.sliding(
                df, with_zone_transitions, before=settings.rsi_length + 1, after=1
            )
            .filter("rsi_zone != 'neutral'")
            .select(*BAR_KEY, "rsi", "rsi_zone", "entered_at", "is_newest")
        )
        filled_df = series.with_previous(
            series.settled(non_neutral_df), "since", F.col("entered_at")
        )
        start_ts = F.coalesce("entered_at", "since").alias("start_ts")
        return filled_df.groupBy("ticker", start_ts, "rsi_zone").agg(
            F.max("ts").alias("end_ts"),
            F.count("*").alias("bars"),
            F.expr("IF(rsi_zone = 'overbought', max(rsi), min(rsi)) AS extreme_rsi"),
            F.max("is_newest").alias("ongoing"),
        )

    return apply_per_series(
        bars.select(*CLOSE_COLUMNS), ["ts"], aggregate_streaks
    ).select(
        "ticker", "start_ts", "end_ts", "rsi_zone", "bars", "extreme_rsi", "ongoing"
    )


def rsi_zone_forward_returns(
    bars: DataFrame, horizon: int = 5, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise forward returns over ``horizon`` bars by year and RSI zone.

    The median is exact. It is found from a cumulative count over each group's sorted distinct
    returns, processed as a series so that a large group never has to fit in a single partition.
    """

    def with_forward_close(df: DataFrame, series: WholeSeries) -> DataFrame:
        forward_close = F.lead("close_price", horizon).over(series.window)
        return with_rsi(df.withColumn("later_close", forward_close), series, settings)

    def compute_return_stats(df: DataFrame, series: Series) -> DataFrame:
        counted_df = series.with_totals(df, cases=F.sum("count"))
        ranked_df = series.with_earlier_sum(counted_df, "below", F.col("count"))
        is_median = "2 * below <= cases AND 2 * (below + count) >= cases"
        return ranked_df.groupBy("cohort", "bar_year", "rsi_zone", "cases").agg(
            F.expr("sum(return_pct * count) / cases AS mean_return_pct"),
            F.expr(f"avg(return_pct) FILTER (WHERE {is_median}) AS median_return_pct"),
            F.expr("sum(IF(return_pct > 0, count, 0)) / cases AS up_share"),
        )

    observations = apply_over_bars(
        bars.select(*CLOSE_COLUMNS), with_forward_close, settings.rsi_length, horizon
    ).filter("rsi IS NOT NULL AND close_price > 0 AND later_close IS NOT NULL")
    return_pct = percent_change(F.col("close_price"), F.col("later_close")).alias(
        "return_pct"
    )
    return_counts = observations.groupBy(
        F.year("ts").alias("bar_year"), "rsi_zone", return_pct
    ).count()
    cohorts = checkpointed(return_counts).withColumn(
        "cohort", F.concat_ws(" ", "bar_year", "rsi_zone")
    )
    return apply_per_series(
        cohorts, ["return_pct"], compute_return_stats, key="cohort"
    ).drop("cohort")


def market_breadth(
    bars: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count advancers, decliners, RSI extremes and band breakouts per exchange and day."""

    def compute_signals(df: DataFrame, series: WholeSeries) -> DataFrame:
        changes = with_changes(with_day_end_flag(df, series), series)
        return with_rsi_and_bands(changes, series, settings)

    signals = apply_over_bars(
        bars.select(*CLOSE_COLUMNS), compute_signals, settings.window_reach, after=1
    )
    return (
        signals.filter("ends_day")
        .withColumn("side", band_side(F.col("close_price")))
        .groupBy(
            exchange_code().alias("exchange_code"), extract_date("ts").alias("bar_date")
        )
        .agg(
            F.expr("count(*) AS tickers"),
            F.expr("count_if(close_change > 0) AS risers"),
            F.expr("count_if(close_change < 0) AS fallers"),
            F.expr("count_if(close_change = 0) AS unchanged"),
            F.expr("count_if(rsi_zone = 'overbought') AS overbought"),
            F.expr("count_if(rsi_zone = 'oversold') AS oversold"),
            F.expr("count_if(side = 'above') AS above_band"),
            F.expr("count_if(side = 'below') AS below_band"),
        )
    )
