"""Readers that load input tables from a data directory using their declared schemas."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tickerloom.schemas import BAR_FEED_SCHEMA, INPUT_SCHEMAS, CORRUPT_RECORD_COLUMN
from tickerloom.sources import folders
from tickerloom.sources.tables import Table

_FEEDS = ("bar_feed", "quote_ticks", "news_feed")


def _table_property(name: str) -> property:
    return property(
        lambda inputs: inputs.read(name), doc=f"The table ``{name}`` as it is now."
    )


@dataclass(frozen=True)
class Inputs:
    """A directory of input tables, each stored as a ``<name>.parquet`` file or directory.

    Files are listed on every access, so a long-running job picks up new data. The bar, quote and
    news feeds can be stored in a separate directory, given by ``feeds``.
    """

    spark: SparkSession
    folder: str
    stored_history: Table | None = None
    feeds: str | None = None

    feed = _table_property("bar_feed")
    quotes = _table_property("quote_ticks")
    news = _table_property("news_feed")
    payloads = _table_property("feed_payloads")
    watchlists = _table_property("watchlists")
    defaults = _table_property("default_tickers")
    recipients = _table_property("report_recipients")
    rated_headlines = _table_property("rated_headlines")
    lexicon = _table_property("sentiment_lexicon")

    @property
    def history(self) -> DataFrame:
        """The current bars, from ``stored_history`` if set and ``bar_history`` otherwise."""
        return (
            self.stored_history.read()
            if self.stored_history
            else self.read("bar_history")
        )

    def with_history(self, table: Table) -> "Inputs":
        """Return a copy that reads bar history from a table maintained by the load jobs."""
        return replace(self, stored_history=table)

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        base_dir = self.feeds if self.feeds and name in _FEEDS else self.folder
        return f"{base_dir}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether an input table exists."""
        return folders.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming DataFrame, oldest files first.

        By default a micro-batch processes all available files. Set ``files_per_batch`` only
        if the files arrive in feed order.
        """
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self.path(name)
        if folders.is_file(self.spark, path):
            # The streaming file source only accepts a single file if its path is a glob pattern.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.parquet(path)


def read_bar_feed(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the bar feed from Parquet, CSV (with a header) or JSON Lines files.

    Malformed CSV or JSON records never fail the read. Fields that cannot be parsed are set to
    null, and the raw record is kept in ``unreadable_record``.
    """
    if file_format == "parquet":
        return spark.read.schema(BAR_FEED_SCHEMA).parquet(path)
    if file_format not in ("csv", "json"):
        raise ValueError(f"A bar feed is parquet, csv or json, not {file_format!r}")
    return spark.read.schema(f"{BAR_FEED_SCHEMA}, {CORRUPT_RECORD_COLUMN} string").load(
        path,
        format=file_format,
        header=True,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
