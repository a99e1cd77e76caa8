"""Per-document word shingle sets, pruned to the shingles that can contribute to a similarity match."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import (
    combine_hashes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    to_list_array,
)
from tickerloom.llm.block_counts import BlockCounts, BlockKeys, map_with_counts
from tickerloom.llm.joins import text_hash
from tickerloom.llm.words import TokenizedTexts

_SHINGLE_SETS_SCHEMA = """doc_id long, n_shingles long, fingerprint binary, anchor long, typicality double,
    tokens array<long>, text_hash long"""


def build_shingle_sets(
    documents: DataFrame, shingle_size: int, threshold_pct: int, block_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``n_shingles``, ``fingerprint`` and ``tokens``.

    Equal sets have equal fingerprints. ``tokens`` holds the hashes of shingles shared with another
    row, in ascending order of corpus frequency. It is empty if they cover less than
    ``threshold_pct`` percent of the set, since the row then cannot reach the similarity threshold.
    Similar sets usually share an ``anchor``: the minimum hash of their mid-frequency shingles, which
    excludes both common phrases and document-specific edits. ``typicality`` is the fraction of
    shingles that are not rare relative to the rest of the set, so it is highest for the least
    edited of a group of near duplicates.
    """
    return map_with_counts(
        documents.select(F.col("doc_id").cast("long"), text_hash(), "text"),
        lambda block: _hash_shingles(
            TokenizedTexts(block["text"].combine_chunks()), shingle_size
        ),
        lambda block, block_counts: _build_block_sets(
            block, block_counts, threshold_pct
        ),
        _SHINGLE_SETS_SCHEMA,
        block_bytes,
    )


def _hash_shingles(words: TokenizedTexts, length: int) -> BlockKeys:
    """Hash each shingle of ``length`` words, zero-padding shorter non-empty texts to one shingle."""
    padded_sizes = np.where(words.sizes > 0, np.maximum(words.sizes, length), 0)
    starts = sizes_to_offsets(padded_sizes)
    padded = np.zeros(starts[-1] + length, np.uint64)
    padded[concat_ranges(starts[:-1], words.sizes)] = words.hashes()
    hashes = padded[:-length]
    for offset in range(1, length):
        hashes = combine_hashes(hashes, padded[offset : offset - length])
    sizes = np.maximum(padded_sizes - length + 1, 0)
    return BlockKeys(hashes[concat_ranges(starts[:-1], sizes)], sizes)


def _build_block_sets(
    block: pa.Table, block_counts: BlockCounts, threshold_pct: int
) -> pa.Table:
    doc_ids = block["doc_id"]
    entries, in_doc_counts = np.unique(
        parent_indices(block_counts.sizes) << 32 | block_counts.places,
        return_counts=True,
    )
    rows = entries >> 32
    key_indices = entries & 0xFFFFFFFF
    tokens = block_counts.keys[key_indices]
    corpus_counts = block_counts.counts[key_indices]
    sizes = np.bincount(rows, minlength=len(doc_ids))
    hash_sums = np.zeros((len(doc_ids), 2), np.uint64)
    for column, hashes in enumerate((tokens, mix64(tokens))):
        hash_sums[sizes > 0, column] = np.add.reduceat(
            hashes, sizes_to_offsets(sizes[sizes > 0])[:-1]
        )

    is_shared = corpus_counts > in_doc_counts
    n_shared = np.bincount(rows[is_shared], minlength=len(doc_ids))
    n_shared[100 * n_shared < threshold_pct * sizes] = 0
    shared_indices = np.flatnonzero(is_shared & (n_shared > 0)[rows])
    shared_indices = shared_indices[
        np.lexsort((corpus_counts[shared_indices], rows[shared_indices]))
    ]
    rows = rows[shared_indices]
    tokens = tokens[shared_indices].view(np.int64)
    corpus_counts = corpus_counts[shared_indices]

    medians = corpus_counts[(sizes_to_offsets(n_shared)[:-1] + n_shared // 2)[rows]]
    is_mid_frequency = (2 * corpus_counts >= medians) & (corpus_counts <= 2 * medians)
    anchors = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(anchors, rows[is_mid_frequency], tokens[is_mid_frequency])
    n_typical = np.bincount(rows[2 * corpus_counts >= medians], minlength=len(doc_ids))
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "fingerprint": pa.array(
                hash_sums.view("V16").ravel().tolist(), pa.binary()
            ),
            "anchor": anchors,
            "typicality": n_typical / np.maximum(sizes, 1),
            "tokens": to_list_array(tokens, n_shared),
            "text_hash": block["text_hash"],
        }
    )
