"""JDBC access to bar history stored in a relational database."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUE_COLUMNS
from tickerloom.workspace import (
    checkpointed,
    project_columns,
    is_local_mode,
    new_scratch_path,
)

URL_SETTING = "spark.tickerloom.jdbc.url"
CONNECTIONS_SETTING = "spark.tickerloom.jdbc.connections"

# Timestamps are stored as ISO strings, which sort chronologically. A JDBC timestamp would be
# converted through the system time zone, where DST skips some local times and repeats others.
_CREATE_TABLE_SQL = """
    CREATE TABLE {table} (
        ticker VARCHAR(1000) NOT NULL,
        ts VARCHAR(26) NOT NULL,
        open_price DOUBLE PRECISION NOT NULL,
        high_price DOUBLE PRECISION NOT NULL,
        low_price DOUBLE PRECISION NOT NULL,
        close_price DOUBLE PRECISION NOT NULL,
        volume BIGINT NOT NULL,
        PRIMARY KEY (ticker, ts)
    )"""
_CREATE_REQUEST_TABLE_SQL = (
    "CREATE TABLE {table} (wanted VARCHAR(1000) NOT NULL, reader INTEGER NOT NULL)"
)
_MAX_TICKER_LENGTH = 1000

_OVERVIEW_SQL = """(
    SELECT bar.*, bars, avg_volume
    FROM (
        SELECT ticker AS summed, COUNT(*) AS bars, MAX(ts) AS newest,
               AVG(CAST(volume AS DOUBLE PRECISION)) AS avg_volume
        FROM {table} WHERE {ticker_range} GROUP BY ticker
    ) sums JOIN {table} bar ON ticker = summed AND ts = newest
    WHERE {ticker_range}
) overview"""

# Some databases ignore trailing spaces when comparing keys, so a "|" terminator is appended to
# any ticker that ends in a space or in the terminator itself.
_NEEDS_TERMINATOR_PATTERN = r"([ |])\z"
_TERMINATOR_PATTERN = r"\|\z"


@dataclass(frozen=True)
class HistoryDatabase:
    """A bar history table accessed over JDBC. Pass any credentials in ``properties``.

    Reads and writes run in up to ``connections`` parallel tasks, partitioned by ticker so that
    the database can look up rows by primary key.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table: str = "bar_history"
    connections: int = 4

    def __post_init__(self) -> None:
        if not (self.table.isascii() and self.table.isidentifier()):
            raise ValueError(f"Not a plain table name: {self.table!r}")

    @classmethod
    def of_session(cls, spark: SparkSession) -> "HistoryDatabase":
        """Create an instance from ``spark.tickerloom.jdbc.url`` and ``...jdbc.connections``.

        Without a URL, local mode falls back to a new embedded database in a scratch directory.
        Only the process that opens it can access it, so it cannot be used on a cluster.
        """
        connections = int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections)))
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url, connections=connections)
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", null_stream_method
        )
        scratch_uri = urlparse(new_scratch_path(spark, "database"), scheme="file")
        storage = "directory" if scratch_uri.scheme == "file" else "memory"
        url = f"jdbc:derby:{storage}:{scratch_uri.path};create=true"
        return cls(spark, url, connections=connections)

    def create(self) -> None:
        """Create the table if it does not exist. Spark's own DDL cannot declare a primary key."""
        if not self._has_table(self.table):
            self._execute(_CREATE_TABLE_SQL.format(table=self.table))

    def seed(self, bars_df: DataFrame) -> None:
        """Seed the table with existing bars. This is a no-op once seeding has completed."""
        marker_table = f"{self.table}_seeded"
        if not self._has_table(marker_table):
            self.create()
            self.append_new(bars_df)
            self._execute(f"CREATE TABLE {marker_table} (unused INTEGER)")

    def append_new(self, bars_df: DataFrame, max_attempts: int = 3) -> None:
        """Insert bars whose key is not already in the table. Each task commits one transaction.

        A task lost just after its commit is retried and fails with a primary key violation.
        The next attempt rereads the existing rows and inserts only the missing ones.
        """
        bars_df = checkpointed(project_columns(bars_df, BAR_COLUMNS))
        min_ts, max_ts = bars_df.agg(F.min("ts"), F.max("ts")).first()
        if min_ts is None:
            return
        for attempts_left in reversed(range(max_attempts)):
            existing_df = self.read_tickers(
                bars_df, min_ts, max_ts + timedelta(microseconds=1)
            )
            try:
                self._insert(
                    checkpointed(bars_df.join(existing_df, list(BAR_KEY), "left_anti"))
                )
                return
            except Py4JJavaError:
                if not attempts_left:
                    raise

    def read(self) -> DataFrame:
        """Read all bars in the table."""
        return self._select(self.table, self._ticker_ranges(), BAR_COLUMNS)

    def read_tickers(
        self,
        tickers_df: DataFrame,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read the given tickers' bars in ``[start, end)``, pushing filters down to the database.

        The tickers are uploaded to a staging table that is dropped after the read, so there is no
        limit on their number and none is interpolated into SQL.
        """
        request_table = f"{self.table}_request_{uuid.uuid4().hex}"
        request_df = _escape_tickers(tickers_df.select("ticker").distinct()).select(
            F.col("ticker").alias("wanted"),
            F.pmod(F.hash("ticker"), self.connections).alias("reader"),
        )
        is_valid_length = (
            F.octet_length(F.encode("wanted", "UTF-16BE")) <= 2 * _MAX_TICKER_LENGTH
        )
        time_filters = [
            f"ts {op} '{_format_timestamp(ts)}'"
            for op, ts in ((">=", start), ("<", end))
            if ts
        ]
        join_condition = " AND ".join(["ticker = wanted", *time_filters])
        subquery = f"(SELECT bar.*, reader FROM {request_table} JOIN {self.table} bar ON {join_condition}) bars"
        predicates = [f"reader = {reader_id}" for reader_id in range(self.connections)]
        self._execute(_CREATE_REQUEST_TABLE_SQL.format(table=request_table))
        try:
            self._write(
                request_df.filter(is_valid_length).coalesce(self.connections),
                request_table,
            )
            return checkpointed(self._select(subquery, predicates, BAR_COLUMNS))
        finally:
            self._execute(f"DROP TABLE {request_table}")

    def overview(self) -> DataFrame:
        """Compute each ticker's bar count, average volume and latest bar in the database."""
        columns = ("ticker", "bars", "avg_volume", "ts", *BAR_VALUE_COLUMNS)
        partition_dfs = (
            self._select(
                _OVERVIEW_SQL.format(table=self.table, ticker_range=predicate),
                None,
                columns,
            )
            for predicate in self._ticker_ranges()
        )
        return reduce(DataFrame.union, partition_dfs).withColumn(
            "bars", F.col("bars").cast("long")
        )

    @property
    def _options(self) -> dict[str, str]:
        return {"fetchsize": "10000", **self.properties}

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection

    def _execute(self, statement: str) -> None:
        with self._connection() as connection:
            connection.createStatement().executeUpdate(statement)

    def _has_table(self, table: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            case_variants = {table, table.lower(), table.upper()}
            return any(
                metadata.getTables(None, None, name, None).next()
                for name in case_variants
            )

    def _insert(self, bars_df: DataFrame) -> None:
        sorted_df = bars_df.repartitionByRange(
            self.connections, *BAR_KEY
        ).sortWithinPartitions(*BAR_KEY)
        self._write(
            _escape_tickers(sorted_df).withColumn("ts", F.col("ts").cast("string")),
            self.table,
        )

    def _write(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(self.url, table, "append", self._options)

    def _select(
        self, table: str, predicates: list[str] | None, columns: tuple[str, ...]
    ) -> DataFrame:
        raw_df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options
        )
        decoded_columns = {
            "ticker": F.regexp_replace("ticker", _TERMINATOR_PATTERN, ""),
            "ts": F.col("ts").cast("timestamp_ntz"),
        }
        return (
            raw_df.toDF(*map(str.lower, raw_df.columns))
            .withColumns(decoded_columns)
            .select(*columns)
        )

    def _ticker_ranges(self) -> list[str]:
        """Return one ticker range predicate per connection, roughly balanced by bar count.

        Counting and sorting run in the database because its collation may differ from Spark's.
        """
        query = f"SELECT ticker, COUNT(*) AS bars FROM {self.table} GROUP BY ticker ORDER BY ticker"
        counts_df = self.spark.read.jdbc(
            self.url, f"({query}) counts", properties=self._options
        )
        counts_df = counts_df.toDF("ticker", "bars").withColumn(
            "place", F.monotonically_increasing_id()
        )
        total_bars = F.sum("bars").over(Window.partitionBy())
        preceding_bars = F.sum("bars").over(Window.orderBy("place")) - F.col("bars")
        bucketed_df = counts_df.withColumn(
            "share", F.floor(preceding_bars * self.connections / total_bars)
        )
        boundaries_df = (
            bucketed_df.filter("share > 0")
            .groupBy("share")
            .agg(F.min_by("ticker", "place"))
        )
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        boundaries = [
            dialect.compileValue(ticker)
            for _, ticker in sorted(boundaries_df.collect())
        ]
        lower_bounds = ["1 = 1", *(f"ticker >= {boundary}" for boundary in boundaries)]
        upper_bounds = [*(f"ticker < {boundary}" for boundary in boundaries), "1 = 1"]
        return [" AND ".join(bounds) for bounds in zip(lower_bounds, upper_bounds)]


def _escape_tickers(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "ticker", F.regexp_replace("ticker", _NEEDS_TERMINATOR_PATTERN, "$1|")
    )


def _format_timestamp(ts: datetime) -> str:
    """Format a timestamp as Spark does, without trailing zeros in the fractional seconds."""
    return ts.isoformat(" ").rstrip("0" if ts.microsecond else "")
