"""Return correlations between tickers that share a watchlist.

A watchlist of n tickers has n(n-1)/2 pairs, so returns are never shuffled per pair. Watchlists are
split into tiles, tiles are hash-partitioned into batches of bounded load, and a ticker's returns
are sent once to each batch that needs them. Pairs are generated within each batch, and only their
statistics are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.history import get_valid_closes
from tickerloom.operators.series import WholeSeries
from tickerloom.operators.skew import TickerScope, skew_join
from tickerloom.workspace import settled

_MIN_DISPERSION = 1e-9

# Maximum number of tickers, and total calendar days of returns, per watchlist block.
_BLOCK_TICKERS, _BLOCK_DAYS = 512, 1 << 20
# One day of returns is one unit of batch load. A pair uses about four times as much memory.
_BATCH_LOAD, _PAIR_LOAD = 1 << 22, 4
_DAYS_PER_STEP = 1 << 16

_CORRELATION_SCHEMA = "ticker_a string, ticker_b string, shared_lists bigint, common_days bigint, correlation double"

# With one close per ticker and date, series and array sizes are bounded by the date range.
_DAILY_SERIES = WholeSeries(("ticker",), ("day",))
_WATCHLIST_SERIES = WholeSeries(("list_no",), ("ticker",))
_TILE_KEY = ["list_no", "block_a", "block_b"]


def watched_pair_correlations(
    watchlist_tickers: DataFrame, bars: DataFrame, min_days: int = 20
) -> DataFrame:
    """Compute the Pearson correlation of daily returns for ticker pairs sharing a ``report_id``."""
    scope = TickerScope(watchlist_tickers.select("ticker").distinct())
    returns = settled(
        _compute_daily_returns(scope.thin(get_valid_closes(bars)), min_days)
    )
    members = skew_join(
        settled(_deduplicate_watchlists(watchlist_tickers)),
        returns.select("ticker", "span"),
    )
    assignments = _assign_batches(settled(_assign_tiles(members)))
    batch_returns = (
        assignments.select("batch", "ticker").distinct().join(returns, "ticker")
    )
    batch_returns = batch_returns.withColumnsRenamed(
        {"batch": "wanted_by", "ticker": "owner"}
    )
    batches = assignments.groupBy("batch").cogroup(batch_returns.groupBy("wanted_by"))
    pair_stats = batches.applyInArrow(
        lambda left, right: _correlate_batch(left, right, min_days), _CORRELATION_SCHEMA
    )
    # A pair's correlation and common days are the same in every batch. Few pairs span multiple
    # batches, so skip map-side aggregation.
    pair_key = ("ticker_a", "ticker_b")
    return (
        pair_stats.repartition(*pair_key)
        .groupBy(*pair_key)
        .agg(
            F.sum("shared_lists").alias("shared_lists"),
            F.max("common_days").alias("common_days"),
            F.max("correlation").alias("correlation"),
        )
    )


def _compute_daily_returns(closes: DataFrame, min_days: int) -> DataFrame:
    """Collect returns per ticker into ``changes`` and ``days``, covering ``span`` days from ``start``."""
    day = F.unix_date(F.col("ts").cast("date")).alias("day")
    daily_closes = closes.groupBy("ticker", day).agg(
        F.max_by("close_price", "ts").alias("close")
    )
    daily_return = F.col("close") / F.lag("close").over(_DAILY_SERIES.window) - 1
    returns = (
        daily_closes.withColumn("change", daily_return)
        .filter("change IS NOT NULL")
        .groupBy("ticker")
        .agg(
            F.expr("min(day) AS start"),
            F.expr("max(day) - min(day) + 1 AS span"),
            F.sort_array(F.collect_list(F.struct("day", "change"))).alias("steps"),
        )
    )
    return returns.filter(F.size("steps") >= min_days).selectExpr(
        "ticker", "start", "span", "steps.day AS days", "steps.change AS changes"
    )


def _deduplicate_watchlists(watchlist_tickers: DataFrame) -> DataFrame:
    """Return the tickers of each distinct watchlist, with its ``list_no`` and ``copies`` count."""
    watchlists = watchlist_tickers.groupBy("report_id").agg(
        F.sort_array(F.collect_set("ticker")).alias("tickers")
    )
    return (
        watchlists.groupBy("tickers")
        .agg(F.count("*").alias("copies"))
        .withColumn("list_no", F.monotonically_increasing_id())
        .select("list_no", "copies", F.explode("tickers").alias("ticker"))
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each ticker to every tile that pairs its ``block`` with a block of its watchlist."""
    weight = F.greatest("span", F.lit(_BLOCK_DAYS // _BLOCK_TICKERS))
    blocks = _WATCHLIST_SERIES.with_earlier_sum(members, "taken", weight).withColumn(
        "block", F.expr(f"taken div {_BLOCK_DAYS}")
    )
    return (
        _WATCHLIST_SERIES.with_totals(
            blocks, last_block=F.max("block"), tickers=F.count("*")
        )
        .filter("tickers > 1")
        .withColumn("other", F.explode(F.sequence(F.lit(0), "last_block")))
        .selectExpr(
            "list_no",
            "least(block, other) AS block_a",
            "greatest(block, other) AS block_b",
            "block",
            "ticker",
            "copies",
            f"span + least(tickers, {_BLOCK_TICKERS}) * {_PAIR_LOAD} div 2 AS load",
        )
    )


def _assign_batches(assignments: DataFrame) -> DataFrame:
    """Hash each tile to a ``batch``. More input increases the batch count, not the batch size."""
    (total_load,) = assignments.agg(F.sum("load")).first()
    batch_id = F.pmod(F.xxhash64(*_TILE_KEY), (total_load or 0) // _BATCH_LOAD + 1)
    return assignments.withColumn("batch", batch_id).drop("load")


def _correlate_batch(
    assignments: pa.Table, returns: pa.Table, min_days: int
) -> pa.Table:
    """Compute pair statistics for one batch. ``shared_lists`` counts only this batch's watchlists."""
    returns = returns.sort_by("owner")
    tickers = returns["owner"].combine_chunks()
    assignments = assignments.append_column(
        "row", pc.index_in(assignments["ticker"], tickers)
    )
    sides = [
        assignments.filter(pc.equal(assignments["block"], assignments[block])).select(
            [*_TILE_KEY, "row", "copies"]
        )
        for block in ("block_a", "block_b")
    ]
    joined = sides[0].join(
        sides[1], _TILE_KEY, join_type="inner", right_suffix="_b", use_threads=False
    )
    pairs = (
        joined.filter(pc.less(joined["row"], joined["row_b"]))
        .group_by(["row", "row_b"], use_threads=False)
        .aggregate([("copies", "sum")])
    )
    a = pairs["row"].to_numpy()
    b = pairs["row_b"].to_numpy()
    common_days = np.zeros(len(a), np.int64)
    correlation = np.ma.masked_all(len(a))
    for pair_idx, counts, x, y in _iter_aligned_returns(returns, a, b):
        common_days[pair_idx], correlation[pair_idx] = counts, _pearson(x, y, counts)
    pair_stats = {
        "ticker_a": tickers.take(a),
        "ticker_b": tickers.take(b),
        "shared_lists": pairs["copies_sum"],
        "common_days": common_days,
        "correlation": correlation,
    }
    return pa.table(pair_stats).filter(common_days >= max(min_days, 1))


def _iter_aligned_returns(
    returns: pa.Table, a: np.ndarray, b: np.ndarray
) -> Iterator[tuple]:
    """Yield chunks of pair indices, common day counts and both tickers' date-aligned returns."""
    start = returns["start"].to_numpy()
    span = returns["span"].to_numpy()
    # Concatenate all series into a dense array with one slot per calendar day, at ``origin + day``.
    origin = np.cumsum(span) - span - start
    indices = np.repeat(origin, pc.list_value_length(returns["days"]).to_numpy())
    indices += pc.list_flatten(returns["days"]).to_numpy()
    values = np.zeros(span.sum())
    has_value = np.zeros(span.sum(), bool)
    values[indices], has_value[indices] = (
        pc.list_flatten(returns["changes"]).to_numpy(),
        True,
    )

    overlap_start = np.maximum(start[a], start[b])
    overlap_days = np.maximum(
        np.minimum(start[a] + span[a], start[b] + span[b]) - overlap_start, 0
    )
    overlap_offsets = np.cumsum(overlap_days) - overlap_days
    split_points = np.flatnonzero(np.diff(overlap_offsets // _DAYS_PER_STEP)) + 1
    for pair_idx in np.split(np.arange(len(a)), split_points):
        pair_idx = pair_idx[overlap_days[pair_idx] > 0]
        lengths = overlap_days[pair_idx]
        offsets, positions = np.cumsum(lengths) - lengths, np.arange(lengths.sum())
        idx_a, idx_b = (
            positions
            + np.repeat(
                origin[side[pair_idx]] + overlap_start[pair_idx] - offsets, lengths
            )
            for side in (a, b)
        )
        is_common = has_value[idx_a] & has_value[idx_b]
        counts = np.add.reduceat(is_common, offsets, dtype=np.int64)
        has_common_days = counts > 0
        yield pair_idx[has_common_days], counts[has_common_days], values[
            idx_a[is_common]
        ], values[idx_b[is_common]]


def _pearson(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> np.ma.MaskedArray:
    """Correlate each segment of ``counts`` values, masking those where either side is near-constant."""
    offsets = np.cumsum(counts) - counts
    ranges = (
        np.maximum.reduceat(v, offsets) - np.minimum.reduceat(v, offsets)
        for v in (x, y)
    )
    is_constant = np.fmin(*ranges) < _MIN_DISPERSION
    x, y = (v - np.repeat(np.add.reduceat(v, offsets) / counts, counts) for v in (x, y))
    xy, xx, yy = (np.add.reduceat(v, offsets) for v in (x * y, x * x, y * y))
    return np.ma.array(
        xy / np.where(is_constant, 1, np.sqrt(xx) * np.sqrt(yy)), mask=is_constant
    )
