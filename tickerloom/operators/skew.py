"""Hot key detection and skew-resistant joins."""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tickerloom.workspace import checkpointed

HOT_KEY_ROWS_SETTING = "spark.tickerloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 32_768

_PARTS_PER_LIMIT = 8
_EVENTS_PER_TICKER = 64
_ROW_OVERHEAD_BYTES = 16
_SALTED_KEY = ["ticker", "_salt"]


@dataclass(frozen=True)
class HotKeys:
    """Row counts for a table's hot keys, and the target number of rows per split.

    Hot keys only affect how work is distributed, never the results, so they can be computed from
    a cheaper table than the one they are applied to.
    """

    counts: Mapping[str | int, int] = field(default_factory=dict)
    part_rows: int = DEFAULT_HOT_KEY_ROWS

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str = "ticker",
        weight: int = 1,
        *,
        costly: bool = False,
    ) -> "HotKeys":
        """Detect hot keys by row count, reading one column and shuffling only partial counts.

        A key is hot if its row count exceeds both half an average shuffle partition and
        ``spark.tickerloom.hotKeyRows``. This allows at most two hot keys per shuffle partition
        regardless of table size, so any table with one row per hot key can be broadcast.
        ``weight`` is the expected fan-out per row and divides the configured threshold.

        Counting all rows of a plain scan is nearly free. For a ``costly`` input, a rollup computes
        the total in the same pass as the per-key counts, where it appears as the largest count.
        """
        conf = df.sparkSession.conf
        min_rows = (
            int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))) // weight
        )
        max_keys = 2 * get_shuffle_partitions(df)
        grouped = df.rollup(key) if costly else df.where(F.isnotnull(key)).groupBy(key)
        candidates_df = grouped.count().where(f"count > {min_rows}")
        top_counts = candidates_df.orderBy(F.desc("count")).limit(max_keys).collect()
        if not top_counts:
            return cls()
        total_rows = top_counts[0]["count"] if costly else df.count()
        threshold = max(1, min_rows, total_rows // max_keys)
        counts = {
            value: count
            for value, count in top_counts
            if value is not None and count > threshold
        }
        return cls(counts, math.ceil(threshold / _PARTS_PER_LIMIT))

    @classmethod
    def among(cls, *dfs: DataFrame) -> "HotKeys":
        """Detect hot tickers across the union of several DataFrames."""
        return cls.of(reduce(DataFrame.union, (df.select("ticker") for df in dfs)))


NO_HOT_KEYS = HotKeys()


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    how: str = "inner",
    hot: HotKeys | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join on ticker to a lookup table with few matches per row, salting hot keys.

    Supports inner, left and left_semi joins.
    """
    hot = hot or HotKeys.of(df)
    if not hot.counts:
        return df.join(lookup_df, ["ticker", *also_on], how)
    salted_df, replicated_df = _salt_hot_keys(df, lookup_df, hot)
    return salted_df.join(replicated_df, [*_SALTED_KEY, *also_on], how).drop("_salt")


def adaptive_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_bytes: Column,
    how: str = "inner",
    *,
    costly: bool = False,
) -> DataFrame:
    """Join to a lookup table with few matches per row, broadcasting it if its measured size fits.

    Otherwise, hot values of the first join key are salted. This counts ``df`` before the join, so
    set ``costly`` to checkpoint it and avoid computing it twice.
    """
    if fits_broadcast(lookup_df, row_bytes):
        return df.join(F.broadcast(lookup_df), [*keys], how)
    df = checkpointed(df) if costly else df
    salted_df, replicated_df = _salt_hot_keys(
        df, lookup_df, HotKeys.of(df, keys[0], costly=costly), keys[0]
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_word_table(
    words_df: DataFrame, lookup_df: DataFrame, also_on: Sequence[str] = ()
) -> DataFrame:
    """Left-join title words to a lookup table with a few numeric columns per ``word``."""
    row_bytes = F.octet_length("word") + 8 * len(lookup_df.columns)
    return adaptive_join(words_df, lookup_df, ["word", *also_on], row_bytes, "left")


def fan_out_to_subscribers(
    events_df: DataFrame, subscribers_df: DataFrame
) -> DataFrame:
    """Return one row per event and subscriber of the event's ticker.

    The skew is in the join output. Both sides are repartitioned because Spark may broadcast either
    one, which would leave the other in a single task. Subscribers are checkpointed so they are
    computed once for both hot key detection and the join.
    """
    subscribers_df = checkpointed(subscribers_df)
    hot = HotKeys.of(subscribers_df, weight=_EVENTS_PER_TICKER, costly=True)
    if not hot.counts:
        return subscribers_df.join(events_df, "ticker")
    num_partitions = get_shuffle_partitions(events_df)
    salted_df, replicated_df = (
        df.repartition(num_partitions, *_SALTED_KEY)
        for df in _salt_hot_keys(subscribers_df, events_df, hot)
    )
    return salted_df.join(replicated_df, _SALTED_KEY).drop("_salt")


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, hot: HotKeys, key: str = "ticker"
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each hot key row and replicate the matching lookup rows for every salt.

    Salts are hashed from row content, so they are deterministic across task retries. As a result,
    exact duplicates share a salt and are not spread across partitions.
    """
    salt_counts = [math.ceil(count / hot.part_rows) for count in hot.counts.values()]
    schema = pa.schema(
        {key: to_arrow_type(df.schema[key].dataType), "_salts": pa.int64()}
    )
    salt_counts_df = df.sparkSession.createDataFrame(
        pa.table([[*hot.counts], salt_counts], schema)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(F.broadcast(salt_counts_df), key, "left")
        return joined_df.withColumn("_salt", salt).drop("_salts")

    return (
        with_salt(df, F.pmod(F.xxhash64(*df.columns), num_salts)),
        with_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame, row_bytes: Column) -> bool:
    """Measure the rows against ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.match(r"\s*(-?\d+)([kmgt]?)", threshold.lower()).groups()
    (size_bytes,) = df.agg(F.sum(row_bytes + _ROW_OVERHEAD_BYTES)).first()
    return (size_bytes or 0) <= int(amount) * 1024 ** ("", "k", "m", "g", "t").index(
        unit
    )


class TickerScope:
    """The tickers a job processes, used to prefilter large tables before a shuffle."""

    def __init__(self, tickers: DataFrame):
        self.tickers = checkpointed(tickers.select("ticker"))
        self._is_small = fits_broadcast(self.tickers, F.octet_length("ticker"))

    def thin(self, df: DataFrame) -> DataFrame:
        """Filter to in-scope tickers at the scan if the scope is small enough to broadcast.

        With a large scope it is cheaper to aggregate every ticker than to shuffle raw rows for a
        join, so filtering is deferred to ``trim`` or a join to ``tickers``.
        """
        if not self._is_small:
            return df
        return df.join(F.broadcast(self.tickers), "ticker", "left_semi")

    def trim(self, results_df: DataFrame) -> DataFrame:
        """Filter results to in-scope tickers if ``thin`` skipped the prefilter."""
        return (
            results_df
            if self._is_small
            else results_df.join(self.tickers, "ticker", "left_semi")
        )
