"""Parse raw report requests into ticker rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import parse_symbols
from tickerloom.operators.skew import skew_join


def _with_entries(watchlists_df: DataFrame, defaults_df: DataFrame) -> DataFrame:
    """Add a ``from_defaults`` flag and an ``entries`` array of (``pos``, ``ticker``) structs.

    The default list is a single watchlist, so it is small enough to collect into one array.
    """
    entry = F.struct(F.col("pos").cast("long").alias("pos"), "ticker")
    default_entries = defaults_df.agg(F.collect_list(entry)).scalar()
    parsed_entries = F.expr(
        "transform(typed, (s, i) -> named_struct('pos', i + 1L, 'ticker', s))"
    )
    return (
        watchlists_df.withColumn(
            "typed", parse_symbols(F.coalesce("symbols", F.lit("")))
        )
        .withColumn("from_defaults", F.size("typed") == 0)
        .withColumn(
            "entries",
            F.when(F.col("from_defaults"), default_entries).otherwise(parsed_entries),
        )
    )


def explode_watchlist_symbols(
    watchlists_df: DataFrame, defaults_df: DataFrame
) -> DataFrame:
    """Explode each request's symbols (the defaults if empty), keeping positions and duplicates."""
    return _with_entries(watchlists_df, defaults_df).select(
        "report_id", F.inline("entries"), "from_defaults"
    )


def get_watchlist_tickers(
    watchlists_df: DataFrame, defaults_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per request and distinct ticker, including the request's ``extra_columns``."""
    ticker = F.explode(F.array_distinct("entries.ticker")).alias("ticker")
    return _with_entries(watchlists_df, defaults_df).select(
        "report_id", ticker, *extra_columns
    )


def get_watched_tickers(watchlists_df: DataFrame, defaults_df: DataFrame) -> DataFrame:
    """Return the distinct tickers across all requests."""
    return get_watchlist_tickers(watchlists_df, defaults_df).select("ticker").distinct()


def compute_fetch_coverage(
    watchlists_df: DataFrame, defaults_df: DataFrame, fetched_df: DataFrame
) -> DataFrame:
    """Count the requested and fetched tickers per request, and list the missing ones."""
    flagged_df = skew_join(
        get_watchlist_tickers(watchlists_df, defaults_df),
        fetched_df.withColumn("found", F.lit(True)),
        "left",
    )
    missing_tickers = F.sort_array(F.collect_list(F.expr("IF(found, NULL, ticker)")))
    coverage_df = flagged_df.groupBy("report_id").agg(
        F.count("*").alias("requested"),
        F.count("found").alias("fetched"),
        F.array_join(missing_tickers, ",").alias("missing"),
    )
    all_requests_df = watchlists_df.select("report_id").join(
        coverage_df, "report_id", "left"
    )
    return all_requests_df.fillna({"requested": 0, "fetched": 0, "missing": ""})
