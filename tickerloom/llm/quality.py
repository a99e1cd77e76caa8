"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Low-rank interactions capture features that are only informative in combination. For example, a
small number of distinct words is normal in a short text but not in a long one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import flatten_list_array, sizes_to_offsets, parent_indices
from tickerloom.llm.factorisation import (
    Features,
    Machine,
    TrainingConfig,
    hash_to_feature_indices,
)
from tickerloom.llm.labels import MAX_TRAINING_ROWS, sample_labelled_documents
from tickerloom.llm.words import (
    TokenizedTexts,
    build_byte_mask,
    map_texts,
    get_byte_lengths,
)

_NUM_BINS = 12

# Byte classes whose frequencies are used as features: lowercase, uppercase, digits, line feeds,
# other whitespace, prose punctuation, other symbols, and non-ASCII bytes.
_BYTE_CLASSES = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"\n",
    rb"[ \t\v\f\r]",
    rb"""[.,;:?'"()-]""",
    rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]",
    rb"[\x80-\xFF]",
)
_BYTE_CLASS_MATRIX = np.array(
    [list(build_byte_mask(pattern)) for pattern in _BYTE_CLASSES], float
).T


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A fitted factorisation machine and the metadata columns it uses as categorical features."""

    machine: Machine
    metadata: Sequence[Column] = ()

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        max_rows: int = MAX_TRAINING_ROWS,
        training: TrainingConfig = TrainingConfig(rank=8),
    ) -> "QualityClassifier":
        """Train on the documents matching at most ``max_rows`` labels from ``aggregate_labels``."""
        inputs = documents.select(
            "doc_id", "text", _hash_categories(metadata).alias("categories")
        )
        return cls(
            Machine.fit(
                sample_labelled_documents(inputs, labels, max_rows),
                _extract_features,
                training,
            ),
            metadata,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with a quality score between 0 and 1.

        The score depends only on the full text and the metadata, so duplicate rows get the same
        score. Null text is scored as an empty string, and null metadata is its own category.
        """
        model = self.machine
        categories = _hash_categories(self.metadata)

        def predict_quality(batch: pa.RecordBatch) -> np.ndarray:
            return model.probabilities(_extract_features(batch))

        score = map_texts(predict_quality, "double", text="text", categories=categories)
        return documents.withColumn("score", score)


def _hash_categories(metadata: Sequence[Column]) -> Column:
    hashes = [F.xxhash64(F.lit(index), column) for index, column in enumerate(metadata)]
    return F.array(*hashes).cast("array<long>")


def _extract_features(batch: pa.RecordBatch) -> Features:
    words = TokenizedTexts(batch["text"])
    hashes = words.hashes()
    bag_of_words = Features.of_words(words, hashes)
    text_stats = [
        *_word_statistics(words.sizes, hashes, bag_of_words),
        *_byte_statistics(batch["text"]),
    ]
    categories, counts = flatten_list_array(batch["categories"])
    return Features.stacked(
        bag_of_words,
        Features.of_measures(np.column_stack(text_stats), _NUM_BINS),
        Features(
            parent_indices(counts),
            hash_to_feature_indices(categories),
            np.ones(len(categories)),
        ),
    )


def _word_statistics(
    sizes: np.ndarray, hashes: np.ndarray, bag_of_words: Features
) -> list[np.ndarray]:
    """Compute features for length and the ratios of distinct, most frequent and doubled words."""
    row_indices = parent_indices(sizes)
    word_counts = np.maximum(sizes, 1)
    max_word_weights = np.zeros(len(sizes))
    np.maximum.at(max_word_weights, bag_of_words.rows, bag_of_words.values)
    repeat_rows = row_indices[1:][
        (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
    ]
    return [
        np.log2(1 + sizes) / 16,
        np.bincount(bag_of_words.rows, minlength=len(sizes)) / word_counts,
        max_word_weights,
        np.sqrt(np.bincount(repeat_rows, minlength=len(sizes)) / word_counts),
    ]


def _byte_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Compute the square root of each byte class's frequency, and the normalised byte entropy."""
    sizes = get_byte_lengths(texts)
    data = np.frombuffer(
        b"".join(texts.cast(pa.binary()).drop_null().to_pylist()), np.uint8
    )
    byte_arrays = np.split(data, sizes_to_offsets(sizes)[1:-1])
    counts = np.array(
        [np.bincount(text_bytes, minlength=256) for text_bytes in byte_arrays]
    )
    frequencies = counts / np.maximum(sizes, 1)[:, None]
    entropy = -(frequencies * np.log2(frequencies + (counts == 0))).sum(axis=1)
    return [*np.sqrt(frequencies @ _BYTE_CLASS_MATRIX).T, entropy / 8]
