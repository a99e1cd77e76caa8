"""Order-dependent computations per key that stay parallel under data skew.

``apply_per_series`` has two execution strategies. Regular keys use ``WholeSeries``, which runs plain
window functions after one shuffle. Hot keys use ``SegmentedSeries``, which splits each key into
consecutive segments and carries state forward from earlier segments. Both produce the same
rows, so an operator is written once against their shared interface.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.operators.skew import HotKeys
from tickerloom.workspace import checkpointed

MAX_SEGMENTS = 200_000

_SAMPLES_PER_SEGMENT = 4
_SEGMENTS_PER_BLOCK = 16
_BLOCK_TO_OVERLAP_RATIO = 4


@dataclass(frozen=True)
class WholeSeries:
    """Series that each fit in one task, partitioned by ``keys`` and sorted by ``order``."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_split = False

    @property
    def window(self) -> WindowSpec:
        """The window for ``lag`` and ``lead``."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def earlier(self) -> WindowSpec:
        """The window frame of all rows preceding the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, -1)

    def trailing(self, length: int) -> WindowSpec:
        """Return the window frame of ``length`` rows ending at the current row."""
        return self.window.rowsBetween(1 - length, 0)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition by key so that an aggregation and subsequent windows share one shuffle."""
        return rows.repartition(*self.keys)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Drop duplicate rows. Duplicates are adjacent once sorted, so no hash table is needed."""
        matches_previous = (
            F.lag(name).over(self.window).eqNullSafe(F.col(name)) for name in self.order
        )
        return (
            rows.withColumn("_copy", reduce(and_, matches_previous))
            .filter("NOT _copy")
            .drop("_copy")
        )

    def settled(self, rows: DataFrame) -> DataFrame:
        """Mark rows as expensive to recompute. A no-op here; ``SegmentedSeries`` checkpoints them."""
        return rows

    def attach(self, rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join a lookup table with at most one row per key."""
        return rows.join(lookup_df, list(self.keys), "left")

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates over the row's whole series."""
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumns(
            {name: value.over(full_window) for name, value in aggregates.items()}
        )

    def numbered(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the 1-based row number within each series."""
        return rows.withColumn(name, F.row_number().over(self.window).cast("long"))

    def with_previous(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the last non-null ``value`` from the preceding rows."""
        return rows.withColumn(name, F.last(value, ignorenulls=True).over(self.earlier))

    def with_earlier_max(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum of ``value`` over all preceding rows; null for the first row."""
        return rows.withColumn(name, F.max(value).over(self.earlier))

    def with_earlier_sum(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the sum of ``value`` over all preceding rows; 0 for the first row."""
        return rows.withColumn(
            name, F.coalesce(F.sum(value).over(self.earlier), F.lit(0))
        )

    def sliding(
        self, rows: DataFrame, transform: "WindowStep", before: int, after: int = 0
    ) -> DataFrame:
        """Add columns that depend on at most ``before`` preceding and ``after`` following rows.

        ``transform`` must use the windows of the series it receives and keep all rows and columns.
        """
        return transform(rows, self)


class SegmentedSeries:
    """Hot-key series processed in segments, with the same method semantics as ``WholeSeries``.

    Segment size scales with the data to cap the segment count at roughly ``MAX_SEGMENTS``. This
    bounds the size of every table broadcast here.
    """

    is_split = True

    def __init__(self, rows: DataFrame, key: str, order: tuple[str, ...], hot: HotKeys):
        self._key = key
        self._order = order
        self._hot = hot
        self._segments = WholeSeries((key, "_segment"), order)
        self._line = WholeSeries((key,), ("_segment",))
        self._cuts, self._most_cuts = self._choose_cuts(rows)

    def gathered(self, rows: DataFrame) -> DataFrame:
        return rows

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate with map-side aggregation, as duplicates cannot be split across segments."""
        return rows.distinct()

    def settled(self, rows: DataFrame) -> DataFrame:
        return checkpointed(rows)

    def attach(self, rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
        hot_lookup_df = lookup_df.filter(F.col(self._key).isin(*self._hot.counts))
        return rows.join(F.broadcast(hot_lookup_df), self._key, "left")

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        totals = rows.groupBy(self._key).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
        return self.attach(rows.drop(*aggregates), totals)

    def numbered(self, rows: DataFrame, name: str) -> DataFrame:
        return self.with_earlier_sum(rows, name, F.lit(1)).withColumn(
            name, F.col(name) + 1
        )

    def with_previous(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        ordered_value = F.when(
            value.isNotNull(), F.struct(*self._order, value.alias("_value"))
        )
        partial_df = self._segments.with_previous(
            self._with_carry(rows, F.max, ordered_value), name, value
        )
        return self._finished(partial_df, name, F.coalesce(name, "_carry._value"))

    def with_earlier_max(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        partial_df = self._segments.with_earlier_max(
            self._with_carry(rows, F.max, value), name, value
        )
        return self._finished(partial_df, name, F.greatest(name, "_carry"))

    def with_earlier_sum(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        partial_df = self._segments.with_earlier_sum(
            self._with_carry(rows, F.sum, value), name, value
        )
        return self._finished(
            partial_df, name, F.col(name) + F.coalesce("_carry", F.lit(0))
        )

    def sliding(
        self, rows: DataFrame, transform: "WindowStep", before: int, after: int = 0
    ) -> DataFrame:
        """Apply ``transform`` to evenly sized blocks, replicating adjacent segments as overlap."""
        rows = self._segmented(rows)
        segment_keys = list(self._segments.keys)
        segment_sizes = self._line.with_totals(
            rows.groupBy(*segment_keys).count(), longest=F.max("count")
        )
        block_size = max(
            self._hot.part_rows, _BLOCK_TO_OVERLAP_RATIO * (before + after)
        )
        min_offset = f"start - {after} - longest" if after else "start"
        max_offset = f"start + count - 1 + {before}" if before else "start"
        block_assignments = self._line.with_earlier_sum(
            segment_sizes, "start", F.col("count")
        ).selectExpr(
            *segment_keys,
            f"start div {block_size} AS _home",
            f"explode(sequence(({min_offset}) div {block_size}, ({max_offset}) div {block_size})) AS _block",
        )
        blocks = rows.join(F.broadcast(block_assignments), segment_keys).drop(
            "_segment"
        )
        result_df = transform(blocks, WholeSeries((self._key, "_block"), self._order))
        return result_df.filter("_block = _home").drop("_block", "_home")

    def in_segments(self, rows: DataFrame) -> tuple[DataFrame, WholeSeries]:
        """Return the rows with their segment index, and a series partitioned by key and segment."""
        return self._segmented(rows), self._segments

    def _choose_cuts(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Return each key's sorted, hash-sampled segment boundaries and the maximum boundary count."""
        hot_row_count = sum(self._hot.counts.values())
        segment_size = math.ceil(
            max(self._hot.part_rows / _SEGMENTS_PER_BLOCK, hot_row_count / MAX_SEGMENTS)
        )
        stride = min(_SAMPLES_PER_SEGMENT, segment_size)
        is_sampled = F.pmod(F.xxhash64(*self._order), segment_size // stride) == 0
        sort_keys = F.sort_array(F.collect_set(F.struct(*self._order)))
        boundary_keys = F.filter(sort_keys, lambda _, index: (index + 1) % stride == 0)
        boundaries = checkpointed(
            rows.filter(is_sampled).groupBy(self._key).agg(boundary_keys.alias("_cuts"))
        )
        (max_boundaries,) = boundaries.agg(F.max(F.size("_cuts"))).first()
        return boundaries, max_boundaries or 0

    def _segmented(self, rows: DataFrame) -> DataFrame:
        """Add ``_segment``, the number of boundaries up to the row, using an unrolled binary search."""
        rows = rows.join(F.broadcast(self._cuts), self._key, "left")
        rows = rows.withColumns(
            {"_place": F.struct(*self._order), "_segment": F.lit(0)}
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            step = f"IF(get(_cuts, _segment + {2**bit - 1}) <= _place, {2**bit}, 0)"
            rows = rows.withColumn("_segment", F.expr(f"_segment + {step}"))
        return rows.drop("_cuts", "_place")

    def _with_carry(
        self, rows: DataFrame, agg_func: Callable[[Column | str], Column], value: Column
    ) -> DataFrame:
        """Add ``_segment`` and ``_carry``, the aggregate of ``value`` over all preceding segments."""
        rows = self._segmented(rows)
        segment_aggregates = rows.groupBy(*self._segments.keys).agg(
            agg_func(value).alias("_carry")
        )
        prefix_aggregates = segment_aggregates.withColumn(
            "_carry", agg_func("_carry").over(self._line.earlier)
        )
        return rows.join(
            F.broadcast(prefix_aggregates), list(self._segments.keys), "left"
        )

    @staticmethod
    def _finished(rows: DataFrame, name: str, value: Column) -> DataFrame:
        return rows.withColumn(name, value).drop("_segment", "_carry")


Series = WholeSeries | SegmentedSeries
WindowStep = Callable[[DataFrame, WholeSeries], DataFrame]


def apply_per_series(
    rows: DataFrame,
    order: Sequence[str],
    transform: Callable[[DataFrame, Series], DataFrame],
    *,
    key: str = "ticker",
    hot: HotKeys | None = None,
    costly: bool = False,
) -> DataFrame:
    """Apply ``transform`` to each key's series, splitting hot keys into segments.

    ``order`` must be unique within a key. Hot keys are detected from ``rows`` unless provided.
    Their rows are read several times, so set ``costly`` to checkpoint anything beyond a plain scan.
    """
    hot = hot or HotKeys.of(rows, key, costly=costly)
    whole_series = WholeSeries((key,), tuple(order))
    if not hot.counts:
        return transform(rows, whole_series)
    is_hot = F.col(key).isin(*hot.counts)
    hot_rows = checkpointed(rows.filter(is_hot)) if costly else rows.filter(is_hot)
    regular_df = transform(rows.filter(F.isnull(key) | ~is_hot), whole_series)
    return regular_df.unionByName(
        transform(hot_rows, SegmentedSeries(hot_rows, key, whole_series.order, hot))
    )


def apply_over_bars(
    bars: DataFrame,
    transform: WindowStep,
    before: int,
    after: int = 0,
    *,
    hot: HotKeys | None = None,
    costly: bool = False,
) -> DataFrame:
    """Add columns computed over a fixed-size sliding window of time-ordered bars."""

    def apply_sliding_window(rows: DataFrame, series: Series) -> DataFrame:
        return series.sliding(rows, transform, before, after)

    return apply_per_series(bars, ["ts"], apply_sliding_window, hot=hot, costly=costly)


def as_of_join(
    events: DataFrame, event_time: str, facts: DataFrame, fact_time: str, hot: HotKeys
) -> DataFrame:
    """Left-join each event to its ticker's latest fact at or before the event time.

    A ticker must have at most one fact per timestamp. Events and facts are unioned into one
    timeline, so this costs a sort rather than a pairwise join. A hash breaks ties between events
    with the same timestamp, so they too can be split across segments.
    """

    def forward_fill_facts(rows: DataFrame, series: Series) -> DataFrame:
        filled_df = series.with_previous(rows, "_known", F.col("_fact"))
        return filled_df.filter("_fact IS NULL").select(*events.columns, "_known.*")

    fact_struct = F.struct(
        *(name for name in facts.columns if name not in events.columns)
    )
    timeline_facts = facts.select(
        "ticker",
        F.col(fact_time).alias("_time"),
        F.lit(-1).alias("_turn"),
        fact_struct.alias("_fact"),
    )
    tiebreaker = F.shiftrightunsigned(F.hash(*events.columns), 1)
    timeline_events = events.withColumns(
        {"_time": F.col(event_time), "_turn": tiebreaker}
    )
    timeline = timeline_events.unionByName(timeline_facts, allowMissingColumns=True)
    return apply_per_series(
        timeline, ("_time", "_turn"), forward_fill_facts, hot=hot, costly=True
    )
