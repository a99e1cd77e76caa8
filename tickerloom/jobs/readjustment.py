"""Rescale stored history after the source adjusts historical prices, e.g. for a stock split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.ingest import deduplicate_batches, prune_history_to_feed_range
from tickerloom.operators.series import Series, apply_per_series
from tickerloom.operators.skew import HotKeys, TickerScope, skew_join
from tickerloom.schemas import BAR_KEY, BAR_PRICE_COLUMNS
from tickerloom.sources import folders
from tickerloom.sources.tables import Published, MergeOnReadTable
from tickerloom.workspace import checkpointed

_FACTORS_SCHEMA = "ticker string, overlap_bars bigint, factor double"


def compute_adjustment_factors(
    history: DataFrame, feed: DataFrame, min_overlap: int = 3, tolerance: float = 0.0005
) -> DataFrame:
    """Compute ``overlap_bars`` and ``factor`` per ticker whose latest batch overlaps its history.

    The factor is the median ratio of downloaded to stored closes, so it is robust to a few
    corrected bars. It is 1 unless enough bars overlap and it differs from 1 beyond ``tolerance``.
    """

    def filter_latest_batch(df: DataFrame, series: Series) -> DataFrame:
        return series.with_totals(df, last_run=F.max("run_ts")).filter(
            "run_ts = last_run"
        )

    def compute_median_ratio(df: DataFrame, series: Series) -> DataFrame:
        ranked = series.numbered(
            series.with_totals(df, overlap_bars=F.count("*")), "rank"
        )
        middle_rows = ranked.filter(
            "2 * rank BETWEEN overlap_bars AND overlap_bars + 2"
        )
        return middle_rows.groupBy("ticker", "overlap_bars").agg(
            F.avg("ratio").alias("ratio")
        )

    batches = deduplicate_batches(feed).select(*BAR_KEY, "run_ts", "close_price")
    latest = apply_per_series(
        batches, ["run_ts", "ts"], filter_latest_batch, hot=HotKeys.of(feed)
    )
    stored = prune_history_to_feed_range(history, feed).selectExpr(
        *BAR_KEY, "close_price AS stored"
    )
    ratios = (
        latest.join(stored, list(BAR_KEY))
        .filter("close_price > 0 AND stored > 0")
        .selectExpr(*BAR_KEY, "close_price / stored AS ratio")
    )
    is_adjusted = (F.col("overlap_bars") >= min_overlap) & (
        F.abs(F.col("ratio") - 1) > tolerance
    )
    factor = F.when(is_adjusted, F.col("ratio")).otherwise(1.0).alias("factor")
    median_ratios = apply_per_series(
        checkpointed(ratios), ["ratio", "ts"], compute_median_ratio
    )
    return median_ratios.select("ticker", "overlap_bars", factor)


def readjust_history(
    feed: DataFrame,
    history: MergeOnReadTable,
    log: Published,
    min_overlap: int = 3,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Multiply all stored prices of each adjusted ticker by its factor, and return the factors.

    Each run records ``factors`` and rescaled ``bars`` as a new version of the write-ahead log
    before upserting the bars. If the latest version is unapplied, it is replayed first, so factors
    are never computed from a partially rescaled history and no bar is rescaled twice.
    """
    _apply_pending_adjustment(log, history)
    bars = history.read()
    with log.next_version() as path:
        compute_adjustment_factors(bars, feed, min_overlap, tolerance).write.parquet(
            f"{path}/factors"
        )
        factors = log.spark.read.schema(_FACTORS_SCHEMA).parquet(f"{path}/factors")
        adjustments = factors.filter("factor != 1")
        prices = {name: F.col(name) * F.col("factor") for name in BAR_PRICE_COLUMNS}
        rescaled = skew_join(
            TickerScope(adjustments).thin(bars), adjustments
        ).withColumns(prices)
        rescaled.select(*history.columns).write.parquet(f"{path}/bars")
    _apply_pending_adjustment(log, history)
    return factors


def _apply_pending_adjustment(log: Published, history: MergeOnReadTable) -> None:
    path = log.current()
    if path and not folders.exists(log.spark, f"{path}/_APPLIED"):
        history.upsert(log.spark.read.schema(history.schema).parquet(f"{path}/bars"))
        history.compact()
        folders.touch(log.spark, f"{path}/_APPLIED")
