"""Incrementally maintain a table of per-bar indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.indicators import DEFAULT_SETTINGS, IndicatorSettings
from tickerloom.operators.indicators import compute_indicator_series
from tickerloom.operators.ranking import (
    get_bars_since,
    get_first_day_start,
    get_latest_bars,
)
from tickerloom.operators.skew import HotKeys, TickerScope, skew_join
from tickerloom.schemas import BAR_KEY, CLOSE_COLUMNS, INDICATOR_FIELDS
from tickerloom.sources.tables import MergeOnReadTable
from tickerloom.workspace import checkpointed

_EMA_COLUMNS = ("ema_fast", "ema_slow", "macd_signal")


def indicator_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the indicator table, which also stores both EMAs to seed incremental updates."""
    schema = (
        f"ticker string, ts timestamp_ntz, close_price double, {INDICATOR_FIELDS}, "
        "ema_fast double, ema_slow double"
    )
    return MergeOnReadTable(spark, path, schema, BAR_KEY, "ts", "year")


def update_indicators(
    bars: DataFrame,
    table: MergeOnReadTable,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> None:
    """Insert indicators for new bars and recompute the rows after any backfilled bar."""
    closes = bars.select(*CLOSE_COLUMNS)
    if table.exists():
        table.upsert(
            _recompute_indicators(checkpointed(table.unstored(closes)), table, settings)
        )
    else:
        table.append(compute_indicator_series(closes, settings))


def revise_indicators(
    bars: DataFrame,
    table: MergeOnReadTable,
    settings: IndicatorSettings = DEFAULT_SETTINGS,
) -> None:
    """Like ``update_indicators``, but also upsert bars whose close price has changed."""
    changed = checkpointed(
        bars.select(*CLOSE_COLUMNS).join(table.read(), list(CLOSE_COLUMNS), "left_anti")
    )
    recomputed = checkpointed(_recompute_indicators(changed, table, settings))
    # Upsert the changed closes last so that a retry still detects them after a partial failure.
    table.upsert(recomputed.join(changed, list(BAR_KEY), "left_anti"))
    table.upsert(recomputed.join(changed, list(BAR_KEY), "left_semi"))


def _recompute_indicators(
    changed: DataFrame, table: MergeOnReadTable, settings: IndicatorSettings
) -> DataFrame:
    """Recompute each affected ticker's indicators from its earliest changed close onward.

    A short lookback of stored rows fills the rolling windows and seeds the EMAs.
    """
    lookback = settings.window_reach
    first_changes = changed.groupBy("ticker").agg(F.min("ts").alias("stale_from"))
    scoped = TickerScope(first_changes).thin(
        table.read().select(*CLOSE_COLUMNS, *_EMA_COLUMNS)
    )
    recent = get_bars_since(scoped, get_first_day_start(changed, "ts"), lookback)
    stored = skew_join(recent, first_changes, hot=HotKeys.of(scoped))
    warmup = get_latest_bars(stored.filter("ts < stale_from"), lookback)
    following = stored.filter("ts > stale_from").join(
        changed, list(BAR_KEY), "left_anti"
    )
    stale = following.select(*CLOSE_COLUMNS).unionByName(changed)
    closes = warmup.selectExpr(
        *CLOSE_COLUMNS, *_EMA_COLUMNS, "false AS is_stale"
    ).unionByName(stale.selectExpr("*", "true AS is_stale"), allowMissingColumns=True)
    return compute_indicator_series(checkpointed(closes), settings).filter("is_stale")
