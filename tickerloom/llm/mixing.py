"""Mixing sources to target weights by systematic sampling.

Each document in a source has an expected sample count of ``target / source_size``. These counts are
cumulatively summed within the source, starting from one random offset, and a document is sampled
once for each integer the sum crosses at its position. Documents are sorted by size, so the sampled
word count differs from the target by less than the source's longest document.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.llm.words import word_count
from tickerloom.workspace import checkpointed

# Documents of the same source and size are hashed into this many buckets, numbered in parallel.
_NUM_BUCKETS = 1024
_BUCKET_KEYS = ["origin", "size", "run"]
# Sums of expected copies are exact in this type, so rounding never adds a copy above the limit.
_DECIMAL_TYPE = "decimal(17, 12)"


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Configuration for a weighted mix of sources.

    ``weight`` is an expression over ``source``, ``source_rank`` and ``source_size``; sources with
    a null or non-positive weight are excluded. A total of ``budget`` times the corpus word count
    is allocated by weight. Each source is capped at ``max_epochs`` times its own word count, and
    any excess is redistributed to the others. The same ``seed`` gives the same mix on any cluster.
    """

    weight: Column
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def weights_by_name(weights: Mapping[str, float]) -> Column:
    """Look up each source's weight by name; unlisted sources are excluded."""
    pairs = [
        F.lit(item)
        for name, weight in weights.items()
        for item in (name, float(weight))
    ]
    return F.try_element_at(F.create_map(*pairs), F.col("source"))


def round_robin_weights(*weights: float) -> Column:
    """Assign the weights round-robin to sources sorted by name, nulls last."""
    return F.get(
        F.lit([float(weight) for weight in weights]),
        F.col("source_rank") % len(weights),
    )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``source`` per row.

    Sizes and targets are word counts; a null or empty text has size 0. A null source is treated
    like any other, and a source with no words yields no copies. Duplicate rows and rows with a null
    id each count as a document. Other columns are ignored, and empty input gives empty output.
    """
    sampled = _assign_sample_counts(documents, F.struct("doc_id"), config)
    return sampled.select(
        "row.doc_id", "size", "source_size", "target", "copies", "origin.source"
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row as specified by ``plan_mix``, numbering its copies from 1 in ``epoch``.

    All columns are preserved, except that an existing ``epoch`` column is replaced.
    """
    sampled = _assign_sample_counts(
        documents.drop("epoch"), F.struct("*"), config
    ).filter("copies > 0")
    return sampled.select(
        "row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("epoch")
    )


def _assign_sample_counts(
    documents: DataFrame, row: Column, config: MixConfig
) -> DataFrame:
    seed = F.lit(config.seed)
    bucketed = documents.select(
        row.alias("row"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("origin"),
        word_count("text").alias("size"),
        F.xxhash64(seed, "doc_id", "text").alias("draw"),
    ).withColumn("run", F.pmod("draw", _NUM_BUCKETS))

    # The prefix sum has three levels: sizes per source, buckets per size and documents per bucket.
    bucket_counts = checkpointed(bucketed.groupBy(*_BUCKET_KEYS).count())
    size_counts = bucket_counts.groupBy("origin", "size").agg(
        F.sum("count").alias("count")
    )
    sources = size_counts.groupBy("origin").agg(
        F.expr("sum(size * count)").alias("source_size")
    )
    size_offset = _exclusive_cumsum(
        "count", Window.partitionBy("origin").orderBy("size")
    )
    size_starts = size_counts.select("origin", "size", size_offset.alias("start"))
    size_starts = size_starts.join(_targets(sources, config), "origin")
    bucket_offset = _exclusive_cumsum(
        "count", Window.partitionBy("origin", "size").orderBy("run")
    )
    bucket_starts = bucket_counts.join(size_starts, ["origin", "size"])
    bucket_starts = bucket_starts.withColumn("start", F.col("start") + bucket_offset)
    position = F.col("start") + F.row_number().over(
        Window.partitionBy(*_BUCKET_KEYS).orderBy("draw")
    )
    indexed = bucketed.join(bucket_starts, _BUCKET_KEYS).withColumn("place", position)

    sample_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _DECIMAL_TYPE
    )
    random_offset = (F.pmod(F.xxhash64(seed, "origin"), 10**9) / 10**9).cast(
        _DECIMAL_TYPE
    )
    cumulative = random_offset + F.col("place") * sample_rate
    return indexed.withColumn(
        "copies", (F.floor(cumulative) - F.floor(cumulative - sample_rate)).cast("int")
    )


def _targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by water-filling, given one row per source.

    Sources saturate in order of capacity per unit weight. Assuming only the first k are saturated
    gives the rest some number of words per unit weight; the true level is the maximum over all k.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("origin.source"))) - 1
    weight, capacity = F.col("weight"), F.col("room")
    weighted = (
        sources.select("*", "origin.source", rank.alias("source_rank"))
        .withColumn("weight", F.greatest(config.weight.cast("double"), F.lit(0.0)))
        .withColumn("room", F.signum(weight) * F.col("source_size") * config.max_epochs)
    )
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(F.try_divide(capacity, weight), "source_rank")
    level = F.try_divide(
        config.budget * F.sum("source_size").over(global_window)
        - _exclusive_cumsum("room", saturation_window),
        F.sum(weight).over(global_window)
        - _exclusive_cumsum("weight", saturation_window),
    )
    target = F.least(capacity, weight * F.max("level").over(global_window)).alias(
        "target"
    )
    return weighted.withColumn("level", level).select("origin", "source_size", target)


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(preceding_rows), F.lit(0))
