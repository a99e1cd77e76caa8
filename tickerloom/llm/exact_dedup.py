"""Exact deduplication by progressive refinement.

Duplicate candidates are narrowed down by text length, then by prefix hash, and finally by a hash
of the full text. A text found to be unique in either of the first two steps is never hashed in
full and is excluded from the final grouping.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.joins import flag_bloom_matches, skew_safe_left_join
from tickerloom.workspace import checkpointed

_WHITESPACE = " \t\n\v\f\r"
_PREFIX_LENGTH = 256


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace, treating null as an empty string."""
    whitespace_chars = map(F.lit, _WHITESPACE)
    return reduce(F.replace, whitespace_chars, F.coalesce(text, F.lit("")))


def find_exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns per row.

    Rows are duplicates if their normalised texts are equal; null and empty texts count as equal.
    The row with the longest original text is kept, with ties broken by smallest id, nulls last.
    Exactly one row per group is marked ``kept``, even among identical rows. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    hashed = checkpointed(
        _hash_duplicate_candidates(documents, F.struct("doc_id", *carry), normalise)
    )
    candidates = hashed.filter("suspect")
    groups = candidates.groupBy("digest").agg(
        F.min("precedence").alias("best"), F.count("*").alias("group_size")
    )
    tiebreak_window = Window.partitionBy("digest", "precedence").orderBy(
        F.col("row").cast("string")
    )
    is_kept = (F.col("precedence") == F.col("best")) & (
        F.row_number().over(tiebreak_window) == 1
    )
    resolved_candidates = skew_safe_left_join(
        candidates, groups, "digest", "group_size", F.xxhash64("precedence")
    ).select(
        "row",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
    )
    unique_docs = hashed.filter("NOT suspect").select(
        "row", "row.doc_id", F.lit(1), F.lit(True)
    )
    passthrough_cols = (F.col("row")[name].alias(name) for name in carry)
    return resolved_candidates.union(unique_docs).select(
        "row.doc_id", "keep_id", "group_size", "kept", *passthrough_cols
    )


def drop_exact_duplicates(
    documents: DataFrame, normalise: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns.

    Only duplicate candidates are shuffled, and each task emits at most one row per group.
    """
    hashed = _hash_duplicate_candidates(documents, F.struct("*"), normalise)
    groups = hashed.filter("suspect").groupBy("digest")
    deduplicated = groups.agg(F.min_by("row", "precedence").alias("row"))
    return (
        hashed.filter("NOT suspect").select("row.*").union(deduplicated.select("row.*"))
    )


def _hash_duplicate_candidates(
    documents: DataFrame, row: Column, normalise: Callable[[Column], Column]
) -> DataFrame:
    """Return each ``row`` with its ``precedence``, plus a ``digest`` if flagged as ``suspect``."""
    text, doc_id = F.col("text"), F.col("doc_id")
    precedence = F.struct(
        -F.coalesce(F.length(text), F.lit(0)), doc_id.isNull(), doc_id
    )
    normalised = documents.select(
        row.alias("row"),
        precedence.alias("precedence"),
        normalise(text).alias("content"),
    ).withColumns(
        {
            "length": F.octet_length("content"),
            "prefix": F.xxhash64(F.substring("content", 1, _PREFIX_LENGTH)),
        }
    )
    blocking_keys = checkpointed(normalised.select("length", "prefix"))
    same_length = flag_bloom_matches(
        blocking_keys, _find_duplicate_keys(blocking_keys, "length")
    ).filter("suspect")
    flagged = flag_bloom_matches(
        normalised, _find_duplicate_keys(same_length, "length", "prefix")
    )
    digest = F.when(
        F.col("suspect"), F.unhex(F.sha2(F.coalesce("content", F.lit("")), 256))
    )
    return flagged.select("row", "precedence", "suspect", digest.alias("digest"))


def _find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)
