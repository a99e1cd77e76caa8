"""Training data selection for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 20_000


def in_fold(fold: int) -> Column:
    """Return whether a row is in ``fold`` (of five) by the CRC-32 of its id; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def aggregate_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return the mean ``label`` (from 0 to 1) for each ``doc_id``, ignoring nulls."""
    valid_labels = labels.select(
        "doc_id", F.col(column).cast("double").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labels by id hash and return their documents with ``label``.

    The sample is small enough to broadcast, so the join shuffles no text. Hashes far too large to
    be sampled are filtered out before the rest are merged in a single task.
    """
    id_hash = F.xxhash64("doc_id")
    fraction = 2 * (max_rows + 100) / max(labels.count(), 1)
    candidates = labels.select("doc_id", "label").filter(
        id_hash / 2.0**64 + 0.5 <= fraction
    )
    sampled = candidates.distinct().orderBy(id_hash, "doc_id", "label").limit(max_rows)
    return documents.join(F.broadcast(sampled), "doc_id")
