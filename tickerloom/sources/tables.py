"""Parquet sinks whose writes are safe to retry after a failure. Files are never overwritten.

Each sink assumes a single writer at a time.
"""

import secrets
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.functions.times import timestamp_ntz_literal
from tickerloom.operators.ranking import newest
from tickerloom.operators.skew import fits_broadcast
from tickerloom.sources import folders
from tickerloom.workspace import checkpointed, project_columns

PARTITION_COLUMN = "period_start"

_WRITERS_PER_PERIOD = 16
_MAX_FILE_ROWS = 20_000_000

LayoutTransform = Callable[[DataFrame], DataFrame]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _build_partition_filter(partitions: Iterable[str]) -> Column:
    return F.col(PARTITION_COLUMN).cast("string").isin(*partitions)


@dataclass(frozen=True)
class Table:
    """An append-only Parquet table with one row per ``key``.

    If ``dated_by`` is set, the table is partitioned by the ``period`` (day, month or year) of that
    timestamp column, which must be constant for a given key. A write then scans only the
    partitions it affects.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    dated_by: str | None = None
    period: str = "day"

    @property
    def columns(self) -> list[str]:
        """The table's column names, in order."""
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return folders.exists(self.spark, self.path)

    def create(self) -> None:
        """Create the table as a schema-only Parquet file if it does not exist."""
        if not self.exists():
            output_dir = (
                f"{self.path}/{PARTITION_COLUMN}=1970-01-01"
                if self.dated_by
                else self.path
            )
            create_empty_df(self.spark, self.schema).write.parquet(output_dir)

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist."""
        return self._visible(F.lit(True))

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows with a timestamp in ``[start, end)``, using partition pruning.

        Filtering ``read()`` opens every file, as Spark cannot skip files by ``timestamp_ntz``.
        """
        ts = F.col(self.dated_by)
        start_ts = timestamp_ntz_literal(start)
        end_ts = timestamp_ntz_literal(end)
        partition_filter = F.col(PARTITION_COLUMN).between(
            self._period_of(start_ts), self._period_of(end_ts)
        )
        return self._visible(partition_filter & (ts >= start_ts) & (ts < end_ts))

    def append(
        self, df: DataFrame, derived_columns: Mapping[str, Column] | None = None
    ) -> None:
        """Append rows whose keys are known to be new.

        Pass wide columns as ``derived_columns`` to defer computing them until after the shuffle.
        """
        self._write(df, self._dealt_out, derived_columns or {})

    def unstored(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table, using null-safe key comparison."""
        if not self.exists():
            return df
        df, predicate = self._scoped(df)
        join_key = F.struct(*self.key)
        existing_keys_df = self._scan(predicate).select(join_key.alias("_key"))
        if not self.dated_by and fits_broadcast(df, row_bytes=F.lit(8)):
            # No partitions to prune, so filter by the small batch's key hashes before the shuffle.
            hashes_df = F.broadcast(df.select(F.xxhash64(join_key).alias("_hash")))
            existing_keys_df = existing_keys_df.join(
                hashes_df, F.xxhash64("_key") == F.col("_hash"), "left_semi"
            )
        return df.join(existing_keys_df, join_key == F.col("_key"), "left_anti")

    def append_new(self, df: DataFrame) -> None:
        """Append only rows with new keys, so that replays are idempotent."""
        self.append(self.unstored(project_columns(df, self.columns)))

    def seed(self, df: DataFrame) -> None:
        """Seed the table with existing rows. This is a no-op once seeding has completed."""
        marker_path = f"{self.path}/_SEEDED"
        if not folders.exists(self.spark, marker_path):
            self._write(self.unstored(df), self._in_key_ranges, {})
            folders.touch(self.spark, marker_path)

    def _visible(self, predicate: Column) -> DataFrame:
        return self._scan(predicate)

    def _period_of(self, ts: Column) -> Column:
        day = ts.cast("date")
        return day if self.period == "day" else F.trunc(day, self.period)

    def _write(
        self,
        df: DataFrame,
        layout_fn: LayoutTransform,
        derived_columns: Mapping[str, Column],
    ) -> None:
        partition_columns = []
        if self.dated_by:
            partitioned_df = layout_fn(
                df.withColumn(PARTITION_COLUMN, self._period_of(F.col(self.dated_by)))
            )
            df = partitioned_df.sortWithinPartitions(PARTITION_COLUMN, *self.key)
            partition_columns = [PARTITION_COLUMN]
        output_df = df.withColumns(dict(derived_columns)).select(
            *self.columns, *partition_columns
        )
        writer = output_df.write.partitionBy(partition_columns)
        # Hadoop commits all task output under the same attempt ID. A unique ID prevents this write
        # from committing files left behind by a crashed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.option("maxRecordsPerFile", _MAX_FILE_ROWS).mode("append").parquet(
            self.path
        )

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        """Salt each partition across writers. Spark merges small buckets and splits large ones."""
        salt = F.pmod(F.hash(*self.key), _WRITERS_PER_PERIOD)
        return (
            df.withColumn("_share", salt)
            .hint("rebalance", PARTITION_COLUMN, "_share")
            .drop("_share")
        )

    def _in_key_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition by key to enable data skipping, at the cost of a sampling pass."""
        return df.repartitionByRange(PARTITION_COLUMN, *self.key)

    def _scan(self, predicate: Column) -> DataFrame:
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        schema = (
            f"{self.schema}, {PARTITION_COLUMN} date" if self.dated_by else self.schema
        )
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .filter(predicate)
            .drop(PARTITION_COLUMN)
        )

    def _scoped(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """Return the checkpointed rows and a predicate limiting scans to possible key matches."""
        df = checkpointed(df)
        if not self.dated_by:
            return df, F.lit(True)
        ts = F.col(self.dated_by)
        min_ts, max_ts, partitions = df.agg(
            F.min(ts), F.max(ts), F.collect_set(self._period_of(ts).cast("string"))
        ).first()
        in_time_range = ts.between(
            timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
        )
        return df, F.isnull(PARTITION_COLUMN) | (
            _build_partition_filter(partitions) & in_time_range
        )


@dataclass(frozen=True)
class MergeOnReadTable(Table):
    """A table that supports upserts using merge-on-read.

    Updates are appended to the ``_revisions`` subdirectory and supersede the base rows at read
    time. A merge therefore writes only the changed rows, and an interruption cannot lose data.
    ``compact`` merges the revisions into the base files.
    """

    def compact(self, spare_newest: bool = False) -> None:
        """Rewrite partitions that have revisions, making the updates visible to any Parquet reader.

        New partitions are staged under ``_compactions`` and then swapped with the old ones, which
        remain there until the table's owner deletes them. An interruption does not affect ``read``
        results, and the next write completes the swap. Streaming jobs can set ``spare_newest`` to
        skip the latest partition, which is still receiving updates.
        """
        self._trade_places()
        partitions = set(
            folders.labels(self.spark, self._revisions.path, PARTITION_COLUMN)
        )
        if partitions and spare_newest:
            partitions.discard(
                max(folders.labels(self.spark, self.path, PARTITION_COLUMN))
            )
        if partitions:
            merged_df = self._visible(_build_partition_filter(partitions))
            with self._compactions.next_version() as staging_dir:
                self._plain(f"{staging_dir}/new").append(merged_df)
            self._trade_places()

    def upsert(self, df: DataFrame, newer_by: Sequence[str] = ()) -> None:
        """Insert rows with new keys and update existing rows that have changed.

        If ``newer_by`` is set, a row is updated only when the incoming values of those columns
        compare greater. Inserts are written last, so their presence implies that the updates have
        also been committed.
        """
        if not self.exists():
            self.append(df)
            return
        df, predicate = self._scoped(project_columns(df, self.columns))
        values = F.struct(*(newer_by or self.columns))
        existing_df = self._current(predicate).select(
            *self.key, "revision", values.alias("_stored")
        )
        is_update = (
            values > F.col("_stored") if newer_by else values != F.col("_stored")
        )
        is_new = F.isnull("revision")
        changes_df = checkpointed(
            df.join(existing_df, list(self.key), "left").filter(is_new | is_update)
        )
        self._revisions.append(
            changes_df.filter(~is_new).withColumn("revision", F.col("revision") + 1)
        )
        self.append(changes_df.filter(is_new))

    @property
    def _revisions(self) -> Table:
        table = self._plain(f"{self.path}/_revisions/rows")
        return replace(
            table, schema=f"{self.schema}, revision int", key=(*self.key, "revision")
        )

    @property
    def _compactions(self) -> "Published":
        return Published(self.spark, f"{self.path}/_compactions")

    def _plain(self, path: str) -> Table:
        return Table(
            self.spark, path, self.schema, self.key, self.dated_by, self.period
        )

    def _waiting(self) -> tuple[str | None, list[str]]:
        """Return the latest compaction's staging directory and its partitions pending a swap."""
        staging_dir = self._compactions.current()
        return staging_dir, (
            folders.labels(self.spark, f"{staging_dir}/new", PARTITION_COLUMN)
            if staging_dir
            else []
        )

    def _trade_places(self) -> None:
        staging_dir, partitions = self._waiting()
        for name in (f"{PARTITION_COLUMN}={partition}" for partition in partitions):
            folders.move(self.spark, f"{self.path}/{name}", f"{staging_dir}/old/{name}")
            folders.move(
                self.spark,
                f"{self._revisions.path}/{name}",
                f"{staging_dir}/revisions/{name}",
            )
            folders.move(self.spark, f"{staging_dir}/new/{name}", f"{self.path}/{name}")

    def _scan(self, predicate: Column) -> DataFrame:
        staging_dir, partitions = self._waiting()
        if not partitions:
            return super()._scan(predicate)
        base_df = super()._scan(
            predicate
            & (F.isnull(PARTITION_COLUMN) | ~_build_partition_filter(partitions))
        )
        return base_df.unionByName(self._plain(f"{staging_dir}/new")._scan(predicate))

    def _scoped(self, df: DataFrame) -> tuple[DataFrame, Column]:
        result = super()._scoped(df)
        self._trade_places()
        return result

    def _write(
        self,
        df: DataFrame,
        layout_fn: LayoutTransform,
        derived_columns: Mapping[str, Column],
    ) -> None:
        self._trade_places()
        super()._write(df, layout_fn, derived_columns)

    def _visible(self, predicate: Column) -> DataFrame:
        return self._current(predicate).drop("revision")

    def _current(self, predicate: Column) -> DataFrame:
        """Return the latest rows with their ``revision``. Unrevised partitions skip the join."""

        def read_base_rows(condition: Column) -> DataFrame:
            return self._scan(condition).withColumn("revision", F.lit(0))

        partitions = folders.labels(self.spark, self._revisions.path, PARTITION_COLUMN)
        if not (partitions if self.dated_by else self._revisions.exists()):
            return read_base_rows(predicate)
        is_revised = (
            F.isnull(PARTITION_COLUMN) | _build_partition_filter(partitions)
            if self.dated_by
            else F.lit(True)
        )
        revisions_df = self._revisions._scan(predicate)
        return (
            read_base_rows(predicate & ~is_revised)
            .unionByName(
                read_base_rows(predicate & is_revised).join(
                    revisions_df, list(self.key), "left_anti"
                )
            )
            .unionByName(newest(revisions_df, self.key, ["revision"]))
        )


@dataclass(frozen=True)
class Published:
    """A versioned dataset in which each write publishes a full snapshot.

    Every write goes to a new ``version=N`` directory. Readers use the latest committed version,
    so they never see a partial refresh. Older versions are left to the storage retention policy,
    except those that a long-running job rotates through ``own_versions``.
    """

    spark: SparkSession
    path: str
    own_versions: folders.RotatingFolders | None = None

    def current(self) -> str | None:
        """Return the directory of the latest committed version, if any."""
        version_dirs = (
            self._folder(version) for version in sorted(self._versions(), reverse=True)
        )
        return next(
            (d for d in version_dirs if folders.exists(self.spark, f"{d}/_FINISHED")),
            None,
        )

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield a new version directory and commit it if the block exits without an error."""
        version_dir = self._folder(max(self._versions(), default=0) + 1)
        with (
            self.own_versions.making(version_dir)
            if self.own_versions
            else nullcontext()
        ):
            yield version_dir
            folders.touch(self.spark, f"{version_dir}/_FINISHED")

    def write(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the next version and return a DataFrame over the written files."""
        with self.next_version() as version_dir:
            df.write.parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def read(self, schema: StructType | str) -> DataFrame:
        """Return the current version, or an empty DataFrame if nothing has been published."""
        version_dir = self.current()
        if version_dir is None:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(version_dir)

    def _versions(self) -> list[int]:
        return [
            int(version) for version in folders.labels(self.spark, self.path, "version")
        ]

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"
