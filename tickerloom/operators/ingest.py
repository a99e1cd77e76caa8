"""Validation and deduplication of downloaded bars.

Rows with the same ``run_ts`` form one download batch, and ``ingest_seq`` is the ingestion order.
Invalid rows are always dropped first, so they never supersede a valid version of a bar.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.times import (
    extract_date,
    is_valid_bar_time,
    interval_since_epoch,
    timestamp_ntz_literal,
    parse_local_timestamp,
)
from tickerloom.operators.ranking import newest
from tickerloom.operators.skew import HotKeys, skew_join
from tickerloom.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    CORRUPT_RECORD_COLUMN,
)

INGEST_METADATA_COLUMNS = ("ingest_seq", "run_ts")


def _build_invalid_field_conditions(feed: DataFrame) -> dict[str, Column]:
    """Map each feed field to a condition that is true when the field fails validation."""
    conditions = {
        **{name: F.isnull(name) for name in (*INGEST_METADATA_COLUMNS, "ticker")},
        "bar_time": ~is_valid_bar_time(F.col("bar_time")),
        **{
            name: F.expr(f"{name} IS NULL OR isnan({name})")
            for name in BAR_VALUE_COLUMNS
        },
    }
    if CORRUPT_RECORD_COLUMN in feed.columns:
        conditions["record"] = F.isnotnull(CORRUPT_RECORD_COLUMN)
    return conditions


def _is_invalid(feed: DataFrame) -> Column:
    return reduce(or_, _build_invalid_field_conditions(feed).values())


def get_valid_bars(feed: DataFrame) -> DataFrame:
    """Return the valid feed rows, with ``bar_time`` parsed into the local timestamp ``ts``."""
    ts = parse_local_timestamp(F.col("bar_time")).alias("ts")
    return feed.filter(~_is_invalid(feed)).select(
        *INGEST_METADATA_COLUMNS, "ticker", ts, *BAR_VALUE_COLUMNS
    )


def get_rejected_bars(feed: DataFrame) -> DataFrame:
    """Return the distinct invalid rows with their ``bad_fields`` and row count (``copies``)."""
    bad_fields = (
        F.when(is_invalid, name)
        for name, is_invalid in _build_invalid_field_conditions(feed).items()
    )
    invalid_df = feed.filter(_is_invalid(feed))
    deduped_df = invalid_df.groupBy(*feed.columns).agg(F.count("*").alias("copies"))
    return deduped_df.select(
        *feed.columns, F.concat_ws(",", *bad_fields).alias("bad_fields"), "copies"
    )


def get_fetched_tickers(feed: DataFrame) -> DataFrame:
    """Return the distinct tickers that have at least one valid bar in the feed."""
    return get_valid_bars(feed).select("ticker").distinct()


def deduplicate_batches(feed: DataFrame) -> DataFrame:
    """Return the latest valid row per batch and bar, with the number of ``versions`` in the batch."""
    group_keys = ("run_ts", *BAR_KEY)
    grouped = get_valid_bars(feed).distinct().groupBy(*group_keys)
    return grouped.agg(
        F.max("ingest_seq").alias("ingest_seq"),
        *_aggregate_latest_values(),
        F.count("*").alias("versions"),
    )


def get_first_versions(feed: DataFrame) -> DataFrame:
    """Return each bar's last row from its earliest batch, as sequential insert-only loads would."""
    return newest(
        get_valid_bars(feed), BAR_KEY, [-interval_since_epoch("run_ts"), "ingest_seq"]
    )


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return each bar's most recent version: the last row from its latest batch."""
    return newest(get_valid_bars(feed), BAR_KEY, ["run_ts", "ingest_seq"])


def get_recent_watched_bars(
    feed: DataFrame, watched_tickers: DataFrame, months: int = 1
) -> DataFrame:
    """Return watched tickers' distinct valid rows within ``months`` calendar months before their run."""
    run_date = extract_date("run_ts")
    bar_date = extract_date("ts")
    is_recent = (bar_date > F.add_months(run_date, -months)) & (bar_date <= run_date)
    recent_df = get_valid_bars(feed).filter(is_recent).distinct()
    return skew_join(recent_df, watched_tickers, hot=HotKeys.of(feed)).select(
        *recent_df.columns
    )


def union_sources(**sources: DataFrame) -> DataFrame:
    """Union the bars of several sources, tagging each row with its source name in ``origin``."""
    tagged_dfs = (
        bars.select(F.lit(origin).alias("origin"), "fetched_at", *BAR_COLUMNS)
        for origin, bars in sources.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def prune_history_to_feed_range(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Filter the stored bars to the feed's time range so that joins can skip older years."""
    min_ts, max_ts = get_valid_bars(feed).agg(F.min("ts"), F.max("ts")).first()
    return history.filter(
        F.col("ts").between(
            timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
        )
    )


def load_audit(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Count the downloaded rows by load outcome for each batch and ticker.

    ``conflicting`` counts already stored bars whose incoming values differ from the existing ones.
    """
    ts = F.when(~_is_invalid(feed), parse_local_timestamp(F.col("bar_time"))).alias(
        "ts"
    )
    deduped_df = feed.groupBy(
        *INGEST_METADATA_COLUMNS, "ticker", ts, *BAR_VALUE_COLUMNS
    ).agg(F.count("*").alias("copies"))
    incoming_df = deduped_df.groupBy("run_ts", *BAR_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        *_aggregate_latest_values(),
    )
    values = F.struct(*BAR_VALUE_COLUMNS)
    stored_df = prune_history_to_feed_range(history, feed).select(
        *BAR_KEY, values.alias("stored")
    )
    # A bar has at most one row per batch, so the number of runs bounds each window partition.
    earlier_batches = (
        Window.partitionBy(*BAR_KEY)
        .orderBy("run_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    existing_values = F.coalesce("stored", F.first(values).over(earlier_batches))
    comparison_df = incoming_df.join(stored_df, list(BAR_KEY), "left").withColumns(
        {"offered": values, "standing": existing_values, "is_valid": F.isnotnull("ts")}
    )
    return comparison_df.groupBy("run_ts", "ticker").agg(
        F.expr("sum(copies) AS received"),
        F.expr("sum(copies - versions) AS repeated"),
        F.expr("sum(IF(is_valid, 0, versions)) AS invalid"),
        F.expr("sum(IF(is_valid, versions - 1, 0)) AS superseded"),
        F.expr("count_if(is_valid AND standing IS NOT NULL) AS already_stored"),
        F.expr("count_if(is_valid AND standing IS NULL) AS inserted"),
        F.expr("count_if(is_valid AND standing != offered) AS conflicting"),
    )


def with_merge_outcome(merged_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Mark each bar of a merged history as inserted, updated or unchanged."""
    values = F.struct(*BAR_VALUE_COLUMNS)
    outcome = (
        F.when(F.isnull("original"), "inserted")
        .when(F.col("original") != values, "updated")
        .otherwise("unchanged")
    )
    joined_df = merged_df.join(
        original_df.select(*BAR_KEY, values.alias("original")), list(BAR_KEY), "left"
    )
    return joined_df.select(*BAR_COLUMNS, outcome.alias("outcome"))


def _aggregate_latest_values() -> list[Column]:
    return [F.max_by(name, "ingest_seq").alias(name) for name in BAR_VALUE_COLUMNS]
