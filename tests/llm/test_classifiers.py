"""Tests for the toxicity and quality classifiers. All abusive and garbled texts are synthetic."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import as_multiset, documents, random_text
from tickerloom.llm import queries
from tickerloom.llm.factorisation import Features, Machine, TrainingConfig
from tickerloom.llm.label_model import LabelModel
from tickerloom.llm.labels import in_fold, aggregate_labels
from tickerloom.llm.lexicons import learn_lexicons
from tickerloom.llm.quality import QualityClassifier
from tickerloom.llm.toxicity import ToxicityClassifier


def labels(spark, rows):
    return aggregate_labels(
        spark.createDataFrame(rows, "doc_id long, mark int"), "mark"
    )


@pytest.mark.parametrize(
    ("query", "column", "threshold", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 0.5, 0.7),
        (queries.quality_scores, "quality", 0.3, 0.8),
    ],
)
def test_held_out_per_class_recall_and_accuracy_meet_thresholds(
    spark, sample_dir, sample_documents, query, column, threshold, least_recall
):
    scores_df = query(spark, sample_dir)
    assert as_multiset(scores_df.select("doc_id")) == as_multiset(
        sample_documents.select("doc_id")
    )
    assert all(row.predicted == (row.score >= threshold) for row in scores_df.collect())
    held_out_df = scores_df.filter("held_out").join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    accuracy = F.avg((F.col("predicted") == F.col(column)).cast("int"))
    recalls = dict(held_out_df.groupBy(column).agg(accuracy).collect())
    assert min(recalls[0], recalls[1]) >= least_recall
    assert held_out_df.agg(accuracy).first()[0] >= 0.95


def test_training_labels_exclude_held_out_fold(spark, sample_dir):
    training_labels_df = queries.read_training_labels(spark, sample_dir, "toxic")
    assert (
        training_labels_df.filter(in_fold(0)).isEmpty()
        and not training_labels_df.isEmpty()
    )


@pytest.mark.parametrize("classifier", [ToxicityClassifier, QualityClassifier])
def test_edge_case_scores_depend_only_on_text(spark, awkward_documents, classifier):
    label_rows = [
        (1, 0),
        (4, 1),
        (8, 1),
        (8, 0),
        (11, 1),
        (12, None),
        (None, 1),
        (99, 0),
    ]
    scored_df = classifier.fit(awkward_documents, labels(spark, label_rows)).score(
        awkward_documents
    )
    assert as_multiset(scored_df.drop("score")) == as_multiset(
        awkward_documents.drop("score")
    )
    scores = {
        (text or "", score)
        for text, score in scored_df.select("text", "score").collect()
    }
    assert len(scores) == len(dict(scores))
    assert all(0 <= score <= 1 for _, score in scores)


@pytest.mark.parametrize("classifier", [ToxicityClassifier, QualityClassifier])
def test_empty_input_returns_no_scores_and_neutral_model(
    spark, no_documents, classifier
):
    model = classifier.fit(no_documents, labels(spark, []))
    assert model.score(no_documents).isEmpty()
    assert model.score(documents(spark, [(1, "a")])).first().score == 0.5


def test_weak_supervision_alone_detects_toxicity_regardless_of_position(spark):
    toxic_phrases = [
        " You IDIOT, you pathetic loser.",
        " shut up, stupid “vermin”",
        " worthless bastards",
    ]
    rows = [
        (i, random_text(i, 60) + (toxic_phrases[i % 3] if i % 8 == 0 else ""))
        for i in range(400)
    ]
    docs_df = documents(spark, rows)
    clean_df = ToxicityClassifier.fit(docs_df, labels(spark, [])).drop_toxic(docs_df)
    assert as_multiset(clean_df) == as_multiset(docs_df.filter("doc_id % 8 != 0"))


def test_duplicated_toxic_text_does_not_add_benign_words_to_lexicons(spark):
    rows = [(i, "grok blarg quiet harbour evening", 1.0) for i in range(30)]
    rows += [(100 + i, f"grok blarg {random_text(i, 20)}", 1.0) for i in range(5)]
    rows += [(200 + i, random_text(i, 200), 0.0) for i in range(50)]
    lexicons = learn_lexicons(
        spark.createDataFrame(rows, "doc_id long, text string, label double")
    )
    terms = {term for lexicon in lexicons for term in lexicon.terms}
    assert terms == {"grok", "blarg", "grok*", "blarg*"}


def test_label_model_recovers_accuracies_without_double_counting_correlated_votes():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.3
    vote_probs = np.where(
        true_labels[:, None],
        [0.8, 0.7, 0.6, 0.7, 0.6, 0.1],
        [0.02, 0.05, 0.1, 0.03, 0.3, 0.7],
    )
    votes = (rng.random(vote_probs.shape) < vote_probs).astype(int)[
        :, [0, 1, 2, 3, 4, 5, 4]
    ]
    polarities = np.array([1, 1, 1, 1, 1, 0, 1])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        vote_patterns, counts, np.full(len(counts), np.nan), polarities
    )

    expected_accuracies = [
        (true_labels[fired > 0] == polarity).mean()
        for fired, polarity in zip(votes.T, polarities)
    ]
    assert model.accuracies == pytest.approx(expected_accuracies, abs=0.04)
    assert model.correlations[4, 6] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    correlated_pattern = np.array([[0, 0, 1, 0, 1, 0, 1]])
    empirical_posterior = true_labels[(votes == correlated_pattern).all(axis=1)].mean()
    assert model.posterior(correlated_pattern)[0] == pytest.approx(
        empirical_posterior, abs=0.07
    )


def test_linear_time_score_and_gradient_match_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.5, (4, 6))
    values = rng.normal(size=6)

    def predict_proba(weights):
        interactions = (
            weights[1:, i] @ weights[1:, j] * values[i] * values[j]
            for i, j in combinations(range(6), 2)
        )
        return 1 / (1 + np.exp(-weights[0] @ values - sum(interactions)))

    features = Features(np.zeros(6, int), np.arange(6), values)
    deltas = 1e-6 * np.eye(24).reshape(24, 4, 6)
    numerical_grads = [
        np.log(predict_proba(parameters - d) / predict_proba(parameters + d)) / 2e-6
        for d in deltas
    ]
    model = Machine(parameters)
    assert model.probabilities(features) == pytest.approx([predict_proba(parameters)])
    assert model.gradients(features, np.ones(1)).ravel() == pytest.approx(
        numerical_grads, abs=1e-7
    )


def test_learns_word_metadata_interactions_that_linear_model_misses(spark):
    rows = [(i, ["alpha", "omega"][i % 2], ["a", None][i // 2 % 2]) for i in range(200)]
    docs_df = documents(spark, rows)
    labels_df = labels(spark, [(i, (i + i // 2) % 2) for i in range(200)])

    def count_misclassified(rank):
        model = QualityClassifier.fit(
            docs_df, labels_df, [F.col("source")], training=TrainingConfig(rank)
        )
        scores_df = (
            model.score(docs_df).select("doc_id", "score").join(labels_df, "doc_id")
        )
        return scores_df.filter("abs(score - label) >= 0.5").count()

    assert count_misclassified(rank=8) == 0 and count_misclassified(rank=0) >= 50


def test_keeps_non_toxic_rows_with_null_ids_and_invalid_utf8(spark):
    text = F.concat(F.lit(random_text(0, 20)), F.unhex(F.lit("20FFC3")).cast("string"))
    docs_df = spark.range(3).select(
        F.lit(None).cast("long").alias("doc_id"), text.alias("text")
    )
    assert (
        ToxicityClassifier.fit(docs_df, labels(spark, [])).drop_toxic(docs_df).count()
        == 3
    )
