"""Text scoring with an n-gram language model trained on the corpus itself.

The model is unpruned: it holds every n-gram of every training text, distributed across the cluster.
Each block of documents fetches the counts of its own n-grams, builds the part of the backoff
automaton that its texts can reach, and traverses it to score them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import (
    combine_hashes,
    sizes_to_offsets,
    batch_slices,
    concat_ranges,
    mix64,
)
from tickerloom.llm.automaton import BackoffAutomaton, Smoothing
from tickerloom.llm.block_counts import BlockCounts, BlockKeys, map_with_counts
from tickerloom.llm.words import TokenizedTexts

BLOCK_BYTES = 8 << 20

# Start and end sentinel tokens. No word maps to them, whatever a text contains.
_START, _END = mix64(np.array([1, 2], np.uint64))

_TOKEN_BATCH_SIZE = 1 << 18
_SCORES_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


def score_texts(
    documents: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score every row.

    A text's tokens are its words, split on ASCII whitespace with A-Z lowercased, plus an end
    token; a null or empty text has only the end token. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total training tokens),
    ``base_score`` (unigram log10 probability), ``score`` (full-model log10 probability) and
    ``perplexity``.

    Duplicate rows and rows with a null id are each counted and scored. Rows where ``held_out`` is
    null are used for training. With no training rows, every token is out of vocabulary and every
    score is 0. Other columns are ignored, and empty input gives empty output. N-grams are
    identified by 62-bit hashes.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, not {order}")
    rows = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "text",
    )
    scores = map_with_counts(
        rows,
        lambda block: _ngram_keys(block, order),
        lambda block, block_counts: _score_block(block, block_counts, order, smoothing),
        _SCORES_SCHEMA,
        block_bytes,
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _ngram_ends(sizes: np.ndarray, order: int) -> list[np.ndarray]:
    """Return a mask per n-gram length of the tokens that end a full n-gram within their text."""
    positions = concat_ranges(np.zeros_like(sizes), sizes)
    return [positions >= context_length for context_length in range(order)]


def _ngram_keys(block: pa.Table, order: int) -> BlockKeys:
    words = TokenizedTexts(block["text"].combine_chunks())
    sizes = words.sizes + 2
    starts = sizes_to_offsets(sizes)[:-1]
    tokens = np.full(sizes.sum(), _END)
    tokens[starts] = _START
    tokens[concat_ranges(starts + 1, words.sizes)] = words.hashes()
    is_training = np.repeat(~block["held_out"].to_numpy(), sizes)

    hashes, training_masks, ngrams = [], [], None
    for end_mask in _ngram_ends(sizes, order):
        ngrams = (
            tokens if ngrams is None else combine_hashes(np.roll(ngrams, 1), tokens)
        )
        hashes.append(ngrams[end_mask])
        training_masks.append(is_training[end_mask])
    hashes = np.concatenate(hashes)
    is_word = np.zeros(len(hashes), bool)
    is_word[: len(tokens)] = tokens != _START
    return BlockKeys(hashes, sizes, np.concatenate(training_masks), is_word)


def _score_block(
    block: pa.Table, block_counts: BlockCounts, order: int, smoothing: Smoothing
) -> pa.Table:
    ngrams = np.full((order, block_counts.sizes.sum()), -1, np.int32)
    ngrams[np.stack(_ngram_ends(block_counts.sizes, order))] = block_counts.places
    smoothed_total = block_counts.total_words + smoothing.added * (
        block_counts.distinct_words + 1
    )
    offsets = sizes_to_offsets(block_counts.sizes)

    def score_batch(batch: slice) -> np.ndarray:
        batch_ngrams, counts = _reindex_ngrams(
            ngrams[:, offsets[batch.start] : offsets[batch.stop]], block_counts.counts
        )
        automaton = BackoffAutomaton(batch_ngrams, counts, smoothed_total, smoothing)
        tokens = batch_ngrams[0]
        weights = automaton.weights[tokens], automaton.traverse(tokens)
        token_stats = np.stack([counts[tokens] > 0, *weights])
        starts = offsets[batch] - offsets[batch.start]
        token_stats[:, starts] = 0
        return np.add.reduceat(token_stats, starts, axis=1)

    n_known, base_scores, scores = np.hstack(
        [*map(score_batch, batch_slices(block_counts.sizes, _TOKEN_BATCH_SIZE))]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": block_counts.sizes - 1,
            "n_known": n_known.astype(np.int64),
            "train_tokens": np.full(len(block), block_counts.total_words),
            "base_score": base_scores,
            "score": scores,
        }
    )


def _reindex_ngrams(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return dense indices and counts for only the n-grams present, preserving -1."""
    is_present = np.zeros(len(counts) + 1, bool)
    is_present[ngrams] = True
    new_indices = np.cumsum(is_present, dtype=np.int32) - 1
    new_indices[-1] = -1
    return new_indices[ngrams], counts[is_present[:-1]]
