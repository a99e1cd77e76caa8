"""Queries that read and validate landed data: requests, raw responses and downloaded bars."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from tickerloom.operators import ingest, watchlists
from tickerloom.sources import payloads
from tickerloom.sources.inputs import Inputs, read_bar_feed
from tickerloom.workspace import new_scratch_path


def watchlist_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's symbols into ordered ticker rows, falling back to the default list."""
    inputs = Inputs(spark, data_dir)
    return watchlists.explode_watchlist_symbols(inputs.watchlists, inputs.defaults)


def bar_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bars from all downloaded CSV files, quarantining malformed files and lines."""
    return _read_payloads(Inputs(spark, data_dir), payloads.parse_bar_files).drop(
        "fetched_at"
    )


def quote_payloads_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw quote responses into typed fields and a live price, quarantining malformed ones."""
    return _read_payloads(Inputs(spark, data_dir), payloads.parse_quotes)


def news_payloads_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw news responses into headline rows in feed order, quarantining malformed ones."""
    return _read_payloads(Inputs(spark, data_dir), payloads.parse_news)


def bar_sources_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union valid bars from the typed feed and CSV files under one schema, keeping duplicates."""
    inputs = Inputs(spark, data_dir)
    return ingest.union_sources(
        feed=ingest.get_valid_bars(inputs.feed).withColumnRenamed(
            "run_ts", "fetched_at"
        ),
        file=payloads.parse_bar_files(inputs.payloads).rows,
    )


def bar_batches_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each download batch, keeping the last valid row per ticker and timestamp."""
    return ingest.deduplicate_batches(Inputs(spark, data_dir).feed)


def fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each watchlist's symbols that have no valid bars and are excluded from its report."""
    inputs = Inputs(spark, data_dir)
    fetched_df = ingest.get_fetched_tickers(inputs.feed)
    return watchlists.compute_fetch_coverage(
        inputs.watchlists, inputs.defaults, fetched_df
    )


def _read_payloads(
    inputs: Inputs, parse: Callable[[DataFrame], payloads.ParseResult]
) -> DataFrame:
    parsed_df, rejected_df = parse(inputs.payloads)
    quarantine_dir = new_scratch_path(inputs.spark, "quarantine")
    payloads.get_quarantine_table(inputs.spark, quarantine_dir).append_new(rejected_df)
    return parsed_df
