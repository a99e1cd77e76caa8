"""Build a training data mix from raw documents.

The pipeline filters toxic documents, removes exact and near duplicates, drops documents
contaminated with benchmark text, and mixes the rest to the target source weights. Each stage is
checkpointed to the cluster's shared storage, so losing an executor recomputes at most part of
one stage.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.exact_dedup import drop_exact_duplicates
from tickerloom.llm.jaccard_join import drop_near_duplicates
from tickerloom.llm.mixing import mix_sources
from tickerloom.llm.queries import read_table, default_mix_config, read_training_labels
from tickerloom.llm.toxicity import ToxicityClassifier
from tickerloom.session import get_spark_session
from tickerloom.workspace import new_scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on ``docs`` and the labels in ``sf_dir``, then drop toxic rows."""
    return ToxicityClassifier.fit(
        docs, read_training_labels(spark, sf_dir, "toxic")
    ).drop_toxic(docs)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Null and blank texts form a single group."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where at least 5% of the text matches the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the default mix config, numbering repeats in ``epoch``."""
    return mix_sources(docs, default_mix_config())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("source_mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``, ``labels`` and ``benchmark`` in ``sf_dir``.

    Every stage preserves extra columns and returns no rows for empty input. See each stage's
    underlying operator for how it handles nulls, ties and duplicate rows.
    """
    checkpoint_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix")
    options = parser.parse_args()
    run(get_spark_session(), options.corpus).write.parquet(options.output)
