"""Predefined corpus queries over a folder of ``<table>.parquet`` datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm import warc
from tickerloom.llm.boilerplate import strip_boilerplate
from tickerloom.llm.decontamination import measure_contamination, build_temp_index
from tickerloom.llm.exact_dedup import find_exact_duplicates, without_white_space
from tickerloom.llm.jaccard_join import find_near_duplicates
from tickerloom.llm.labels import in_fold, aggregate_labels
from tickerloom.llm.language_model import score_texts
from tickerloom.llm.mixing import MixConfig, plan_mix, round_robin_weights
from tickerloom.llm.quality import QualityClassifier
from tickerloom.llm.toxicity import ToxicityClassifier
from tickerloom.llm.web import extract_visible_text
from tickerloom.workspace import new_scratch_path

# Folds held out from training: labels for the classifiers, texts for the language model.
_CLASSIFIER_HOLDOUT_FOLD = 0
_LM_HOLDOUT_FOLD = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read and aggregate one column of the ``labels`` table, excluding the holdout fold."""
    labels = read_table(spark, folder, "labels")
    return aggregate_labels(labels.filter(~in_fold(_CLASSIFIER_HOLDOUT_FOLD)), column)


def default_mix_config() -> MixConfig:
    """Return the default mix: round-robin source weights 5, 2, 1, a 1.5x budget, up to two epochs."""
    return MixConfig(round_robin_weights(5, 2, 1), budget=1.5, max_epochs=2)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout fold."""
    documents = read_table(spark, folder, "documents")
    classifier = ToxicityClassifier.fit(
        documents, read_training_labels(spark, folder, "toxic")
    )
    return _select_predictions(classifier.score(documents), threshold=0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality, using the log2 bucket of ``n_chars`` as metadata."""
    documents = read_table(spark, folder, "documents")
    labels = read_training_labels(spark, folder, "quality")
    classifier = QualityClassifier.fit(
        documents, labels, metadata=[F.floor(F.log2("n_chars"))]
    )
    return _select_predictions(classifier.score(documents), threshold=0.3)


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's visible text and remove boilerplate lines repeated across its site."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select(
        "page_id", "url", extract_visible_text(F.col("html")).alias("text")
    )
    return strip_boilerplate(texts)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of words each document contributes to the default mix."""
    plan = plan_mix(read_table(spark, folder, "documents"), default_mix_config())
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    digest = F.sha2(without_white_space(F.col("text")), 256)
    documents = read_table(spark, folder, "documents").withColumn("text_sha256", digest)
    return find_exact_duplicates(documents, carry=["text_sha256"])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, and read every record back through the index."""
    archive_dir = new_scratch_path(spark, "warc")
    index = warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
    return warc.read_records(index, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark overlap, both exact and with up to two inserted words."""
    index = build_temp_index(read_table(spark, folder, "documents"))
    return measure_contamination(
        index, read_table(spark, folder, "benchmark"), slop=2
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model fit on 80% of the corpus."""
    return score_texts(
        read_table(spark, folder, "documents"), held_out=in_fold(_LM_HOLDOUT_FOLD)
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        in_fold(_CLASSIFIER_HOLDOUT_FOLD).alias("held_out"),
        "score",
        predicted,
    )
