"""A toxicity classifier trained with weak supervision.

Lexicon and regex labelling functions vote on every document. A generative label model estimates
their accuracies and correlations from the votes across the corpus, and assigns each document a
posterior label. A linear classifier is trained on those labels and is the only model used to score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.factorisation import Features, Machine, TrainingConfig
from tickerloom.llm.label_model import LabelModel
from tickerloom.llm.labels import MAX_TRAINING_ROWS, sample_labelled_documents
from tickerloom.llm.lexicons import (
    GENERAL_LEXICONS,
    Lexicon,
    LexiconMatcher,
    learn_lexicons,
    tokenise_words,
)
from tickerloom.llm.words import map_texts
from tickerloom.workspace import checkpointed

# Regex labelling functions, as (label, RE2 pattern) pairs.
TOXICITY_PATTERNS = {
    "name_calling": (
        1,
        r"(?i)\byou(?:'re| are) (?:such an? |so |an? )(?:dumb|fool|liar|useless)",
    ),
    "threat": (
        1,
        r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself)\b",
    ),
    "dismissal": (1, r"(?i)\b(?:shut up|go to hell|i hate you|nobody likes you)\b"),
    "masked_word": (1, r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)"),
    "courtesy": (0, r"(?i)\b(?:thank you|kind regards|much appreciated)\b"),
}

# Labelling functions based on a text's hit count across all lexicons and its word count.
HIT_COUNT_RULES = {
    "several_hits": (1, lambda n_hits, n_words: n_hits >= 2),
    "dense_hits": (1, lambda n_hits, n_words: n_hits * 100 > n_words),
    "few_or_no_hits": (0, lambda n_hits, n_words: n_hits * 400 <= n_words),
}

# Bounds the number of distinct vote combinations that the label model is fitted on.
MAX_LABELING_FUNCTIONS = 20

_BINS = 12
_TRAINING_CONFIG = TrainingConfig(rank=0, mixes=3, learning_rate=0.3, decay=1e-4)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear classifier with its lexicons, label model and labelling function names (``voters``)."""

    lexicons: Sequence[Lexicon]
    voters: Sequence[str]
    label_model: LabelModel
    machine: Machine

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        lexicons: Sequence[Lexicon] = GENERAL_LEXICONS,
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> "ToxicityClassifier":
        """Train on documents (``doc_id``, ``text``) and zero or more labels from ``aggregate_labels``.

        Additional lexicons are learned from at most ``max_rows`` labelled documents, and the
        classifier is fitted on the posterior labels of at most ``max_rows`` documents. The label
        model uses the votes on all documents. Without labels, supervision comes only from the given
        lexicons and the patterns. Duplicate rows are counted separately, and rows with a null id
        are treated as unlabelled. Training on empty input makes every score 0.5.
        """
        texts = documents.select(
            F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"),
            F.make_valid_utf8("text").alias("text"),
        )
        lexicons = (
            *lexicons,
            *learn_lexicons(sample_labelled_documents(texts, labels, max_rows)),
        )
        polarities = {lexicon.name: 1 for lexicon in lexicons}
        polarities |= {
            name: polarity
            for name, (polarity, _) in (HIT_COUNT_RULES | TOXICITY_PATTERNS).items()
        }
        if (
            not len(lexicons) + len(HIT_COUNT_RULES | TOXICITY_PATTERNS)
            == len(polarities)
            <= MAX_LABELING_FUNCTIONS
        ):
            raise ValueError(
                f"There may be {MAX_LABELING_FUNCTIONS} voters, each with a name of its own"
            )
        matcher = LexiconMatcher(lexicons)

        vote_mask = map_texts(
            partial(_compute_vote_masks, matcher), "long", text="text"
        ).alias("ballot")
        votes = checkpointed(
            texts.select("doc_id", vote_mask).join(labels, "doc_id", "left")
        )
        label_model, posteriors = _fit_label_model(
            votes, np.array([*polarities.values()])
        )
        soft_labels = votes.filter("doc_id IS NOT NULL").join(
            F.broadcast(posteriors), "ballot"
        )
        soft_labels = soft_labels.select(
            "doc_id", F.coalesce("label", "posterior").alias("label")
        )
        examples = sample_labelled_documents(texts, soft_labels, max_rows)
        model = Machine.fit(
            examples, partial(_extract_features, matcher), _TRAINING_CONFIG
        )
        return cls(lexicons, (*polarities,), label_model, model)

    def toxicity(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""
        matcher = LexiconMatcher(self.lexicons)
        model = self.machine

        def predict_toxicity(batch: pa.RecordBatch) -> np.ndarray:
            return model.probabilities(_extract_features(matcher, batch))

        return map_texts(predict_toxicity, "double", text=F.make_valid_utf8(text))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column. Identical texts get the same toxicity score."""
        return documents.withColumn("score", self.toxicity("text"))

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, with their columns unchanged."""
        return documents.filter(self.toxicity("text") < threshold)


def _compute_vote_masks(matcher: LexiconMatcher, batch: pa.RecordBatch) -> np.ndarray:
    """Return a bitmask per text, with a bit set for each labelling function that fires."""
    words = tokenise_words(batch["text"])
    lexicon_hits, total_hits = matcher.hits(words)
    votes = [
        *(lexicon_hits > 0).T,
        *(
            predicate(total_hits, words.sizes)
            for _, predicate in HIT_COUNT_RULES.values()
        ),
        *(
            pc.match_substring_regex(batch["text"], pattern).fill_null(False)
            for _, pattern in TOXICITY_PATTERNS.values()
        ),
    ]
    return (1 << np.arange(len(votes))) @ np.array([np.asarray(vote) for vote in votes])


def _fit_label_model(
    votes: DataFrame, polarities: np.ndarray
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted model and the ``posterior`` of each observed vote mask (``ballot``)."""
    vote_counts = votes.groupBy("ballot", F.col("label").isNull())
    vote_counts = vote_counts.agg(
        F.count("*").alias("count"), F.avg("label").alias("label")
    ).toArrow()
    vote_counts = vote_counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    vote_masks, counts, labels = (
        vote_counts[name].to_numpy() for name in ("ballot", "count", "label")
    )

    def unpack_votes(masks: np.ndarray) -> np.ndarray:
        return masks[:, None] >> np.arange(len(polarities)) & 1

    model = LabelModel.fit(unpack_votes(vote_masks), counts, labels, polarities)
    unique_masks = np.unique(vote_masks)
    posteriors = pa.table(
        {
            "ballot": unique_masks,
            "posterior": model.posterior(unpack_votes(unique_masks)),
        }
    )
    return model, votes.sparkSession.createDataFrame(posteriors)


def _extract_features(matcher: LexiconMatcher, batch: pa.RecordBatch) -> Features:
    """Extract hashed word features, plus hit counts and densities per lexicon and overall."""
    words = tokenise_words(batch["text"])
    hits = np.column_stack(matcher.hits(words))
    hits_per_thousand = 1000 * hits / np.maximum(words.sizes, 1)[:, None]
    hit_stats = np.log2(1 + np.hstack([hits, hits_per_thousand])) / 6
    return Features.stacked(
        Features.of_words(words, words.hashes()), Features.of_measures(hit_stats, _BINS)
    )
