"""Per-ticker state for streams whose results depend on quote order.

Spark's keyed state operators send all of a key's rows in a micro-batch to one task. That causes
skew, since one ticker can be a third of the feed. State is stored in a table with one row per
ticker instead. Each micro-batch joins that table and uses the same series operators as batch jobs,
which split hot tickers across tasks.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.quotes import normalize_quotes, drop_late_quotes
from tickerloom.operators.series import Series, apply_per_series
from tickerloom.operators.skew import skew_join
from tickerloom.sources import folders
from tickerloom.sources.tables import Published, Table

LAST_QUOTE_SCHEMA = "ticker string, seq bigint, quote_ts timestamp_ntz"


class TickerStateStore:
    """Versioned state table with one row per ticker.

    Each row starts with the ``LAST_QUOTE_SCHEMA`` columns: the ticker's latest in-order quote.

    Snapshots are published by batch ID, so a replayed micro-batch starts from the same state as its
    first attempt. Only the last few snapshots written by a run are retained.

    A quote whose ``seq`` is at or below the ticker's stored ``seq`` is treated as a duplicate, even
    if its file merely arrived out of order. The ``skipped`` table counts both cases per micro-batch
    and ticker.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str = LAST_QUOTE_SCHEMA):
        self.spark = spark
        self.path = path
        self.schema = schema
        skipped_schema = "batch_id bigint, ticker string, quotes bigint"
        self.skipped = Table(
            spark, f"{path}/skipped", skipped_schema, ("batch_id", "ticker")
        )
        self._own_states = folders.RotatingFolders(spark)

    def before(self, batch_id: int) -> DataFrame:
        """Return the state at the start of the given micro-batch."""
        previous_snapshot = self._of_batch(batch_id - 1)
        if batch_id > 0 and not previous_snapshot.current():
            raise FileNotFoundError(
                f"The stream cannot go on without its state in {previous_snapshot.path}"
            )
        return previous_snapshot.read(self.schema)

    def newest(self) -> DataFrame:
        """Return the state after the last completed micro-batch."""
        started_batch_ids = sorted(
            map(int, folders.labels(self.spark, self.path, "batch")), reverse=True
        )
        return self.before(
            next((n + 1 for n in started_batch_ids if self._of_batch(n).current()), 0)
        )

    def advance(
        self, batch_df: DataFrame, batch_id: int, changed_df: DataFrame
    ) -> None:
        """Upsert ``changed_df`` into the state by ticker and publish the micro-batch's snapshot."""
        state_df = self.before(batch_id)
        if batch_id > 0:
            self._count_skipped(batch_df, batch_id, state_df)
        unchanged_df = state_df.join(changed_df, "ticker", "left_anti")
        next_snapshot = self._of_batch(batch_id)
        with self._own_states.making(next_snapshot.path):
            next_snapshot.write(
                unchanged_df.unionByName(changed_df.select(*unchanged_df.columns))
            )

    def _count_skipped(
        self, batch_df: DataFrame, batch_id: int, state_df: DataFrame
    ) -> None:
        (max_seq,) = state_df.agg(F.max("seq")).first()
        candidates_df = batch_df.filter(F.col("seq") <= max_seq).select("ticker", "seq")
        if not candidates_df.isEmpty():
            joined_df = skew_join(
                candidates_df, state_df.selectExpr("ticker", "seq AS reached")
            )
            skipped_df = joined_df.filter("seq <= reached")
            counts_df = skipped_df.groupBy("ticker").agg(F.count("*").alias("quotes"))
            self.skipped.append_new(
                counts_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            )

    def _of_batch(self, batch_id: int) -> Published:
        return Published(self.spark, f"{self.path}/batch={batch_id}")


def apply_over_new_quotes(
    batch_df: DataFrame,
    state_df: DataFrame,
    transform: Callable[[DataFrame, Series], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to a micro-batch's normalized quotes in arrival order.

    Duplicate and late quotes are dropped, both within and across micro-batches. The ticker's state
    row is available in the ``carried`` struct column.
    """

    def filter_and_transform(quotes_df: DataFrame, series: Series) -> DataFrame:
        state_struct_df = state_df.select(
            "ticker", F.struct(*state_df.columns[1:]).alias("carried")
        )
        new_quotes_df = series.attach(
            series.distinct(quotes_df), state_struct_df
        ).filter(
            "carried IS NULL OR (seq > carried.seq AND quote_ts >= carried.quote_ts)"
        )
        return transform(drop_late_quotes(new_quotes_df, series), series)

    # Micro-batches get no column pruning or predicate pushdown, so every pass is a full scan.
    return apply_per_series(
        normalize_quotes(batch_df), ["seq"], filter_and_transform, costly=True
    )
