"""Detect and remove documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.joins import anti_join_documents
from tickerloom.llm.phrase_search import find_window_matches
from tickerloom.llm.positional_index import PositionalIndex
from tickerloom.workspace import new_scratch_path

DEFAULT_WINDOW_SIZE = 13
DEFAULT_THRESHOLD_PERCENT = 5


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_size: int = DEFAULT_WINDOW_SIZE,
    slop: int = 0,
    threshold_percent: int = DEFAULT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` per indexed row.

    ``n_hit`` counts the words covered by exact matches from ``find_window_matches``. A row is
    contaminated if ``n_hit`` is positive and at least ``threshold_percent`` percent of its words.
    ``items`` lists the ids of the exactly matched benchmark items, sorted as strings. A final
    column, ``n_near``, also counts words in matches that require ``slop``, which reveals benchmark
    text with inserted words.

    Null text has no words in either table. Duplicate documents and those with a null id are
    evaluated independently. A duplicate item is listed once, and an item with a null id contributes
    matches but is not listed. An empty benchmark matches nothing, and an empty index returns an
    empty DataFrame.
    """
    return _flag_contaminated(
        index, benchmark, window_size, slop, threshold_percent
    ).drop("text_hash")


def _flag_contaminated(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_size: int,
    slop: int,
    threshold_percent: int,
) -> DataFrame:
    key_cols = ["segment", "first_word"]
    preceding_rows = (
        Window.partitionBy(*key_cols)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_newly_covered(condition: Column) -> Column:
        covered_until = F.greatest(
            "start", F.max(F.when(condition, F.col("end"))).over(preceding_rows)
        )
        return F.when(
            condition & (F.col("end") > covered_until), F.col("end") - covered_until
        )

    match_stats = (
        find_window_matches(index, benchmark, window_size, slop)
        .withColumns(
            {
                "hit": count_newly_covered(F.col("exact")),
                "near": count_newly_covered(F.lit(True)),
            }
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("hit").alias("n_hit"),
            F.sum("near").alias("n_near"),
            F.collect_set(F.when(F.col("exact"), F.col("item_id"))).alias("items"),
        )
    )
    # A document with no words shares its join key with the next one, so exclude it from the join.
    documents = index.documents
    joined = documents.filter("n_words > 0").join(match_stats, key_cols, "left")
    joined = joined.unionByName(
        documents.filter("n_words = 0"), allowMissingColumns=True
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return joined.select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.sort_array("items"), F.array()).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= threshold_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def build_temp_index(documents: DataFrame) -> PositionalIndex:
    """Index the documents in shared scratch storage, for callers without a persistent index."""
    return PositionalIndex.build(
        documents, new_scratch_path(documents.sparkSession, "postings")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = DEFAULT_WINDOW_SIZE,
    threshold_percent: int = DEFAULT_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop contaminated documents, preserving all columns.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    flagged = _flag_contaminated(
        build_temp_index(documents), benchmark, window_size, 0, threshold_percent
    )
    return anti_join_documents(documents, flagged.filter("contaminated"))
