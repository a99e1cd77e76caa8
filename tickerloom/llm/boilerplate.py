"""Remove boilerplate lines based on their per-host frequency.

A line is boilerplate on a host if it appears on too large a share of that host's pages. The same
line may be content on another host, and lines that are merely common across the web are kept. The
10% default follows Gibson, Punera and Tomkins (2005), as large sites have several templates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.joins import skew_safe_left_join
from tickerloom.llm.web import extract_host
from tickerloom.operators.skew import fits_broadcast
from tickerloom.workspace import checkpointed

# Each host's line hashes are bucketed because array lookups in Spark are linear scans.
_NUM_BUCKETS = 256
_ADDED_COLUMNS = ("host", "text", "n_lines", "n_dropped")


def find_boilerplate_lines(
    pages: DataFrame, max_share: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Return ``host``, ``line_hash``, ``line_pages`` and ``host_pages`` for each boilerplate line.

    A boilerplate line appears on more than ``max_share`` of its host's pages and on at least
    ``min_pages`` pages. The minimum prevents small sites from losing all their content. Regardless
    of page count, a host has fewer such lines than its mean lines per page divided by ``max_share``.
    """
    if not 0 < max_share <= 1:
        raise ValueError(f"max_share must lie above 0 and up to 1, not at {max_share}")
    pages_with_host = pages.select(
        extract_host(F.col("url")).alias("host"), "text"
    ).filter("host IS NOT NULL")
    hashes = F.transform(F.filter(_split_lines(), _has_content), _line_hash)
    repeated_lines = (
        pages_with_host.select(
            "host", F.explode(F.array_distinct(hashes)).alias("line_hash")
        )
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
    )
    host_counts = pages_with_host.groupBy("host").agg(F.count("*").alias("host_pages"))
    line_stats = skew_safe_left_join(
        repeated_lines, host_counts, "host", "host_pages", F.col("line_hash")
    )
    return line_stats.filter(F.col("line_pages") / F.col("host_pages") > max_share)


def strip_boilerplate(
    pages: DataFrame, max_share: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Remove boilerplate lines from pages (``url``, ``text``), returning one row per input row.

    Adds ``host``, ``n_lines`` (non-blank lines before removal) and ``n_dropped``, replacing any
    existing columns with those names. Lines are trimmed before comparison. Blank lines, null texts
    and the texts of pages without a host are preserved. A line is counted once per row containing
    it, so duplicate rows count separately. Lines at exactly ``max_share`` are kept. Empty input
    returns an empty DataFrame.
    """
    bucket = F.pmod("line_hash", _NUM_BUCKETS).alias("bucket")
    host_boilerplate = checkpointed(
        find_boilerplate_lines(pages, max_share, min_pages)
        .groupBy("host", "host_pages", bucket)
        .agg(F.collect_list("line_hash").alias("hashes"))
        .groupBy("host", "host_pages")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket", "hashes"))).alias(
                "boilerplate"
            ),
            F.sum(F.size("hashes")).alias("n_hashes"),
        )
    )
    df = pages.select(
        F.struct("*").alias("row"),
        extract_host(F.col("url")).alias("host"),
        _split_lines().alias("lines"),
    ).withColumn("row", F.col("row").dropFields(*_ADDED_COLUMNS))
    if fits_broadcast(
        host_boilerplate, F.octet_length("host") + 40 * F.col("n_hashes")
    ):
        df = df.join(F.broadcast(host_boilerplate), "host", "left")
    else:
        df = skew_safe_left_join(
            df, host_boilerplate, "host", "host_pages", F.xxhash64("row.url", "lines")
        )

    def should_keep(line: Column) -> Column:
        line_hash = _line_hash(line)
        bucket_hashes = F.try_element_at("boilerplate", F.pmod(line_hash, _NUM_BUCKETS))
        return ~F.coalesce(F.array_contains(bucket_hashes, line_hash), F.lit(False))

    def count_lines(lines: Column | str) -> Column:
        return F.coalesce(F.array_size(lines), F.lit(0))

    return df.withColumn("kept", F.filter("lines", should_keep)).select(
        "row.*",
        "host",
        F.array_join("kept", "\n").alias("text"),
        count_lines(F.filter("lines", _has_content)).alias("n_lines"),
        (count_lines("lines") - count_lines("kept")).alias("n_dropped"),
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))


def _has_content(line: Column) -> Column:
    return _trim_line(line) != ""


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_trim_line(line))
