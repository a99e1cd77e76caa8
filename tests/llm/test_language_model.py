import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, collect_id_and_text, random_text, words
from tickerloom.llm import queries
from tickerloom.llm.labels import in_fold
from tickerloom.llm.language_model import score_texts

START, END = "the start", "the end"


class ReferenceModel:
    """Reference smoothed n-gram model that uses dictionaries instead of an automaton."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for text in texts:
            tokens = [START, *words(text), END]
            for length in range(1, order + 1):
                self.counts.update(zip(*(tokens[offset:] for offset in range(length))))
        self.vocabulary = {ngram[0] for ngram in self.counts if len(ngram) == 1} - {
            START
        }
        self.total = sum(self.counts[word,] for word in self.vocabulary)

    def chance(self, context, word):
        if not context:
            return (self.counts[word,] + 0.5) / (
                self.total + 0.5 * (len(self.vocabulary) + 1)
            )
        prior_weight = 4 * max(self.counts[context], 1) ** 0.75
        smoothed_count = self.counts[*context, word] + prior_weight * self.chance(
            context[1:], word
        )
        return smoothed_count / (self.counts[context] + prior_weight)

    def score(self, text, order):
        tokens = (START, *words(text), END)
        return sum(
            math.log10(self.chance(tokens[max(0, pos - order + 1) : pos], tokens[pos]))
            for pos in range(1, len(tokens))
        )


def assert_matches_reference_model(scores_df, corpus_df, order):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    rows = collect_id_and_text(corpus_df)
    model = ReferenceModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], order
    )
    expected = []
    for doc_id, text in rows:
        tokens = [*words(text), END]
        counts = (
            len(tokens),
            sum(token in model.vocabulary for token in tokens),
            model.total,
        )
        log_probs = model.score(text, 1), model.score(text, order)
        expected.append((doc_id, is_held_out(doc_id), *counts, *log_probs))

    def sort_results(results):
        return sorted(results, key=lambda row: (str(row[:5]), row[6]))

    actual = sort_results(row[:7] for row in scores_df.collect())
    for actual_row, expected_row in zip(actual, sort_results(expected), strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9)


def test_query_matches_reference_model_and_beats_unigram_baseline(
    spark, sample_dir, sample_documents
):
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_matches_reference_model(scores_df, sample_documents, 3)
    model_score, base_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert model_score > 0.9 * base_score


@pytest.mark.parametrize("order", [1, 2, 5])
def test_edge_cases_match_reference_model(awkward_documents, order):
    scores_df = score_texts(awkward_documents, in_fold(1), order, block_bytes=100_000)
    assert_matches_reference_model(scores_df, awkward_documents, order)


def test_reference_probabilities_sum_to_one_in_every_context():
    model = ReferenceModel(["a b a b c", "b b", ""], 3)
    for context in [
        (),
        (START,),
        ("a",),
        ("a", "b"),
        ("c", "a"),
        ("new", "b"),
        ("a", "new"),
    ]:
        probabilities = (
            model.chance(context, word) for word in [*model.vocabulary, "unknown"]
        )
        assert sum(probabilities) == pytest.approx(1)


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    (row,) = score_texts(documents(spark, [(1, "a b")]), held_out=F.lit(True)).collect()
    assert row == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)


def test_empty_input_returns_no_rows(no_documents):
    assert score_texts(no_documents, in_fold(1)).isEmpty()


def test_handles_multiple_blocks_per_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    corpus_df = documents(
        session, [(doc_id, random_text(doc_id, 100)) for doc_id in range(200)]
    )
    assert_matches_reference_model(
        score_texts(corpus_df, in_fold(1), block_bytes=1), corpus_df, 3
    )
