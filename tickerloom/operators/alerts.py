"""Price moves and threshold alerts.

A move is always measured against the previous price, whether or not that price triggered an alert.
Gradual drift therefore never triggers an alert, and neither does a first price or a move from 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import percent_change, approx_quantiles
from tickerloom.functions.times import extract_date, hour_start
from tickerloom.operators.quotes import (
    QUOTE_KEY,
    TIME_ORDER,
    apply_over_prices,
    normalize_quotes,
    drop_late_quotes,
)
from tickerloom.operators.ranking import newest
from tickerloom.operators.sentiment import get_top_titles, score_fetches, with_sentiment
from tickerloom.operators.series import (
    Series,
    WholeSeries,
    as_of_join,
    apply_per_series,
)
from tickerloom.operators.skew import HotKeys, fan_out_to_subscribers
from tickerloom.operators.watchlists import get_watchlist_tickers

MOVE_COLUMNS = (*QUOTE_KEY, "old_price", "new_price", "move_pct")
MOVE_FIELDS = (
    "ticker string, seq bigint, quote_ts timestamp_ntz, old_price double, new_price double, "
    "move_pct double"
)

# Even a hot ticker has at most 24 polls a day, so poll series are never split.
POLL_SERIES = WholeSeries(("ticker",), ("quote_ts",))


def with_previous_price(prices: DataFrame, series: Series) -> DataFrame:
    """Add ``old_price``, the last non-null price before each quote."""
    return series.with_previous(prices, "old_price", F.col("price"))


def abs_move_pct() -> Column:
    """Return the absolute percent change from ``old_price`` to ``price``."""
    return F.abs(percent_change(F.col("old_price"), F.col("price")))


def to_price_moves(price_pairs: DataFrame) -> DataFrame:
    """Compute the percent move from ``old_price`` to ``price``, dropping rows where it is null."""
    move_pct = percent_change(F.col("old_price"), F.col("price"))
    price_moves = price_pairs.withColumns(
        {"new_price": F.col("price"), "move_pct": move_pct}
    )
    return price_moves.filter("move_pct IS NOT NULL").select(*MOVE_COLUMNS)


def moves(prices: DataFrame, series: Series) -> DataFrame:
    """Compute the moves between consecutive prices in a series."""
    return to_price_moves(with_previous_price(prices, series))


def filter_moves_by_threshold(
    price_moves: DataFrame, threshold: Column | float
) -> DataFrame:
    """Keep moves of at least ``threshold`` percent in either direction."""
    return price_moves.filter(F.abs("move_pct") >= threshold)


def price_alerts(
    quotes: DataFrame, threshold: float = 2, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return every move between a ticker's consecutive prices that meets the threshold."""
    return filter_moves_by_threshold(
        apply_over_prices(quotes, moves, hot_keys), threshold
    )


def estimate_move_quantiles(quotes: DataFrame) -> DataFrame:
    """Compute the count, maximum and approximate quantiles of absolute moves per ticker."""

    def summarize_moves(prices: DataFrame, series: Series) -> DataFrame:
        abs_moves = moves(prices, series).select(
            "ticker", F.abs("move_pct").alias("size")
        )
        return abs_moves.groupBy("ticker").agg(
            F.count("*").alias("moves"),
            F.max("size").alias("max_move"),
            *approx_quantiles("size"),
        )

    return apply_over_prices(quotes, summarize_moves)


def get_hourly_polls(
    quotes: DataFrame, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return the latest quote per ticker and ``hour_start``, even if its price is null."""
    hourly = quotes.withColumn("hour_start", hour_start("quote_ts"))
    return newest(hourly, ["ticker", "hour_start"], order_by)


def get_in_order_hourly_polls(quotes: DataFrame) -> DataFrame:
    """Apply ``get_hourly_polls`` using arrival order only. The input must have no late quotes."""
    return get_hourly_polls(quotes, ["seq"])


def sweep_alert_thresholds(
    quotes: DataFrame, thresholds: Sequence[float] = (1, 2, 3, 5, 10)
) -> DataFrame:
    """Count the alerts that hourly polling would have triggered, per ticker and threshold."""
    abs_moves = with_previous_price(
        normalize_quotes(get_hourly_polls(quotes)), POLL_SERIES
    ).select(
        "ticker",
        extract_date("quote_ts").alias("day"),
        abs_move_pct().alias("size"),
        F.explode(F.lit(list(thresholds))).alias("threshold_pct"),
    )
    daily_counts = abs_moves.groupBy("ticker", "threshold_pct", "day").agg(
        F.count("size").alias("moves"),
        F.expr("count_if(size >= threshold_pct) AS alerts"),
    )
    return daily_counts.groupBy("ticker", "threshold_pct").agg(
        F.sum("moves").alias("moves"),
        F.sum("alerts").alias("alerts"),
        F.expr("count_if(alerts > 0) AS alert_days"),
    )


def get_alert_subscriptions(watchlists: DataFrame, defaults: DataFrame) -> DataFrame:
    """Return one row per ticker for each request with price alerts enabled, with its threshold."""
    alert_requests = watchlists.filter(
        "real_time AND nanvl(alert_threshold, NULL) IS NOT NULL"
    )
    return get_watchlist_tickers(alert_requests, defaults, "alert_threshold")


def build_monitor_alerts(poll_moves: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Fan out each move between polls to every subscription whose threshold it meets."""
    alerts = filter_moves_by_threshold(
        fan_out_to_subscribers(poll_moves, subscriptions), F.col("alert_threshold")
    )
    return alerts.select("report_id", *MOVE_COLUMNS)


def replay_poll_moves(quotes: DataFrame) -> DataFrame:
    """Replay stored quotes to reproduce the live monitor's moves, excluding late arrivals."""

    def compute_poll_moves(rows: DataFrame, series: Series) -> DataFrame:
        on_time_quotes = drop_late_quotes(series.distinct(rows), series)
        return moves(get_in_order_hourly_polls(on_time_quotes), POLL_SERIES)

    return apply_per_series(
        normalize_quotes(quotes).drop("change_pct"),
        ["seq"],
        compute_poll_moves,
        costly=True,
    )


def alert_news_context(
    quotes: DataFrame, news: DataFrame, lexicon: DataFrame, threshold: float = 2
) -> DataFrame:
    """Enrich each price alert with the sentiment and lead headline as of its timestamp."""
    hot_keys = HotKeys.among(quotes, news)
    alerts = price_alerts(quotes, threshold, hot_keys).select(*QUOTE_KEY, "move_pct")
    fetches = newest(get_top_titles(news), ["ticker", "fetched_at"], ["fetch_id"])
    lead_titles = fetches.select(
        "ticker", "fetched_at", F.get("titles", 0).alias("lead_title")
    )
    context = score_fetches(fetches, lexicon).join(
        lead_titles, ["ticker", "fetched_at"]
    )
    enriched_alerts = as_of_join(
        alerts, "quote_ts", context.drop("headlines"), "fetched_at", hot_keys
    )
    return with_sentiment(enriched_alerts).select(
        *alerts.columns, "fetch_id", "score", "sentiment", "lead_title"
    )
