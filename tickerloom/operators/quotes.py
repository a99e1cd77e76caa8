"""Live quote prices, price boards, intraday indicators and feed health metrics.

``seq`` is the arrival order, and rows with the same ``seq`` are duplicates. Event-time ordering
sorts by ``quote_ts`` and then ``seq``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.indicators import DEFAULT_SETTINGS, IndicatorSettings
from tickerloom.functions.quotes import (
    arrow,
    day_change,
    live_price,
    price_source,
    quoted_price,
)
from tickerloom.functions.signals import band_side
from tickerloom.functions.times import extract_date, day_start, add_days
from tickerloom.operators.indicators import with_bands, with_indicators
from tickerloom.operators.ranking import (
    get_bars_since,
    get_first_day_start,
    newest,
    with_day_end_flag,
)
from tickerloom.operators.series import (
    Series,
    WholeSeries,
    as_of_join,
    apply_over_bars,
    apply_per_series,
)
from tickerloom.operators.skew import NO_HOT_KEYS, HotKeys, skew_join
from tickerloom.schemas import CLOSE_COLUMNS, INDICATOR_COLUMNS
from tickerloom.workspace import checkpointed

QUOTE_KEY = ("ticker", "seq", "quote_ts")
TIME_ORDER = ("quote_ts", "seq")


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    """Replace the source fields with a single ``price`` and a rounded ``change_pct``."""
    selected_df = quotes.select(*QUOTE_KEY, quoted_price().alias("price"), "change_pct")
    return selected_df.withColumns(
        {"price": live_price(F.col("price")), "change_pct": day_change("change_pct")}
    )


def with_direction_arrow(df: DataFrame) -> DataFrame:
    """Add the direction ``arrow`` for ``change_pct``. Rows without a quote default to no change."""
    filled_df = df.fillna({"change_pct": 0.0})
    return filled_df.withColumn("arrow", arrow(F.col("change_pct")))


def get_normalized_quotes(quotes: DataFrame) -> DataFrame:
    """Return the distinct quotes with their price, price source, change and direction arrow."""
    normalized_df = quotes.select(
        "seq",
        "ticker",
        "quote_ts",
        live_price(quoted_price()).alias("price"),
        price_source().alias("price_source"),
        day_change("change_pct").alias("change_pct"),
    )
    return with_direction_arrow(normalized_df.distinct())


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each ticker's latest quote, normalized, even if it has no price. Supports streaming."""
    return normalize_quotes(newest(quotes, ["ticker"], TIME_ORDER))


def price_board(
    tickers: DataFrame, latest_quotes: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left-join the tickers to the output of ``get_latest_quotes`` and add the direction arrow."""
    return with_direction_arrow(skew_join(tickers, latest_quotes, "left", hot=hot_keys))


def apply_over_prices(
    quotes: DataFrame,
    transform: Callable[[DataFrame, Series], DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Apply ``transform`` to each ticker's distinct priced quotes in event-time order."""

    def deduplicate_and_transform(df: DataFrame, series: Series) -> DataFrame:
        return transform(series.distinct(df), series)

    priced_df = normalize_quotes(quotes.filter(quoted_price().isNotNull())).drop(
        "change_pct"
    )
    return apply_per_series(
        priced_df,
        TIME_ORDER,
        deduplicate_and_transform,
        hot=hot_keys or HotKeys.of(quotes),
    )


def with_late_flag(df: DataFrame, series: Series) -> DataFrame:
    """Add ``is_late``, true if a newer quote arrived first. ``series`` must be ordered by ``seq``."""
    running_max_df = series.with_earlier_max(df, "_reached", F.col("quote_ts"))
    return running_max_df.withColumn(
        "is_late", F.expr("(_reached > quote_ts) IS TRUE")
    ).drop("_reached")


def drop_late_quotes(df: DataFrame, series: Series) -> DataFrame:
    """Drop late-arriving quotes so that arrival order matches event-time order."""
    return with_late_flag(df, series).filter("NOT is_late").drop("is_late")


def quote_indicators(
    quotes: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute RSI, MACD and Bollinger bands, treating each live price as the close of one bar."""

    def compute_indicators(df: DataFrame, series: Series) -> DataFrame:
        closes = df.withColumnRenamed("price", "close_price")
        return with_indicators(closes, series, settings)

    indicators = apply_over_prices(quotes, compute_indicators)
    return indicators.selectExpr(*QUOTE_KEY, "close_price AS price", *INDICATOR_COLUMNS)


def quote_feed_health(quotes: DataFrame) -> DataFrame:
    """Count duplicate, late, fallback-priced and unpriced quotes per ticker and day."""

    def compute_health_metrics(df: DataFrame, series: Series) -> DataFrame:
        deduped_df = (
            series.gathered(df).groupBy(*df.columns).agg(F.count("*").alias("copies"))
        )
        return (
            with_late_flag(deduped_df, series)
            .groupBy("ticker", extract_date("quote_ts").alias("quote_date"))
            .agg(
                F.expr("count(*) AS quotes"),
                F.expr("sum(copies - 1) AS repeated"),
                F.expr("count_if(is_late) AS late"),
                F.expr("count_if(source = 'current_price') AS from_current"),
                F.expr("count_if(source = 'regular_market_price') AS from_regular"),
                F.expr("count_if(source = 'previous_close') AS from_previous"),
                F.expr("count_if(source IS NULL) AS unpriced"),
            )
        )

    return apply_per_series(
        quotes.select(*QUOTE_KEY, price_source().alias("source")),
        ["seq"],
        compute_health_metrics,
    )


def quote_band_breaches(
    quotes: DataFrame, bars: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the live prices outside the daily Bollinger bands as of the start of their day.

    The as-of join runs on distinct ticker-day pairs, so the quotes only need an equi-join.
    """
    hot_keys = HotKeys.among(quotes, bars)
    day = day_start("quote_ts").alias("day")
    ticker_days = checkpointed(quotes.select("ticker", day).distinct())
    closes = get_bars_since(
        bars.select(*CLOSE_COLUMNS),
        get_first_day_start(ticker_days, "day"),
        settings.band_length,
    )
    daily_bands = as_of_join(
        ticker_days,
        "day",
        _compute_closing_bands(closes, hot_keys, settings),
        "known_from",
        NO_HOT_KEYS,
    )
    prices = normalize_quotes(quotes).select(*QUOTE_KEY, "price", day)
    # Duplicates get the same salt, so deduplicate hot tickers before the join.
    is_hot = F.col("ticker").isin(*hot_keys.counts)
    combined_df = prices.filter(~is_hot).unionByName(prices.filter(is_hot).distinct())
    return (
        skew_join(combined_df, daily_bands, hot=hot_keys, also_on=["day"])
        .withColumn("side", band_side(F.col("price")))
        .filter("side IS NOT NULL")
        .select(*QUOTE_KEY, "price", "bar_ts", "upper_band", "lower_band", "side")
        .distinct()
    )


def _compute_closing_bands(
    closes: DataFrame, hot_keys: HotKeys, settings: IndicatorSettings
) -> DataFrame:
    """Compute the bands of each day's last bar, effective from the following midnight."""

    def compute_daily_bands(df: DataFrame, series: WholeSeries) -> DataFrame:
        return with_bands(with_day_end_flag(df, series), series, settings)

    bands = apply_over_bars(
        closes,
        compute_daily_bands,
        settings.window_reach,
        after=1,
        hot=hot_keys,
        costly=True,
    )
    return bands.filter("ends_day AND upper_band IS NOT NULL").select(
        "ticker",
        add_days(day_start("ts"), 1).alias("known_from"),
        F.col("ts").alias("bar_ts"),
        "upper_band",
        "lower_band",
    )
