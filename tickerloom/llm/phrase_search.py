"""Phrase and proximity search for n-gram windows of benchmark items in a positional index.

Within each segment, the rarest term of a window generates candidate start positions. These are then
intersected with the offset-adjusted posting lists of the remaining terms, rarest first.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import (
    flatten_list_array,
    sizes_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
)
from tickerloom.llm.positional_index import PositionalIndex, extract_terms

BLOCK_CHARACTERS = 8 << 20

_CANDIDATE_BATCH_SIZE = 1 << 18
_MATCHES_SCHEMA = """segment long, first_word long, doc_id long, item_id string, start long, end long,
    exact boolean"""


class _ItemBlock(NamedTuple):
    """A dictionary-encoded block of benchmark items, where ``words`` indexes into ``terms``."""

    ids: pa.Array
    terms: np.ndarray
    words: np.ndarray
    sizes: np.ndarray


def find_window_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Find all matches in the index for each window of the benchmark items (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item; a shorter, non-empty item is one window. A
    document matches if it contains those words in order, with at most ``slop`` extra words between
    them in total. Returns ``doc_id``, ``item_id`` as a string, the matched word range from ``start``
    to ``end`` (exclusive), and an ``exact`` flag; ``segment`` and ``first_word`` disambiguate rows
    with duplicate ids. Items are broadcast in blocks, each flushed on reaching ``block_characters``.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    blocks = _iter_item_blocks(benchmark, block_characters)
    matches = (_find_block_matches(index, items, window, slop) for items in blocks)
    return reduce(
        DataFrame.union,
        matches,
        index.spark.createDataFrame([], _MATCHES_SCHEMA).limit(0),
    )


def _iter_item_blocks(
    benchmark: DataFrame, block_characters: int
) -> Iterator[_ItemBlock]:
    def encode_block(block: list) -> _ItemBlock:
        ids, texts = (pa.array(column, pa.string()) for column in zip(*block))
        terms, sizes = extract_terms(texts)
        return _ItemBlock(ids, *np.unique(terms, return_inverse=True), sizes)

    block, char_count = [], 0
    items = benchmark.filter("text != ''").select(
        F.col("item_id").cast("string"), "text"
    )
    for item in items.toLocalIterator():
        block.append(item)
        char_count += len(item.text)
        if char_count >= block_characters:
            yield encode_block(block)
            block, char_count = [], 0
    if block:
        yield encode_block(block)


def _find_block_matches(
    index: PositionalIndex, items: _ItemBlock, window: int, slop: int
) -> DataFrame:
    broadcast_items = index.spark.sparkContext.broadcast(tuple(items))

    def search(postings: pa.Table, documents: pa.Table) -> pa.Table:
        return _search_segment(
            _Postings(postings),
            documents,
            _ItemBlock(*broadcast_items.value),
            window,
            slop,
        )

    terms = index.spark.createDataFrame(pa.table({"term": items.terms}))
    postings = index.postings.join(F.broadcast(terms), "term", "left_semi").groupBy(
        "segment"
    )
    documents = index.documents.filter("n_words > 0").groupBy("segment")
    return postings.cogroup(documents).applyInArrow(search, _MATCHES_SCHEMA)


class _Postings:
    """A segment's posting lists, packed into one sorted array of (list id, position) entries."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("term")
        self.terms = rows["term"].to_numpy()
        self.positions, self.sizes = flatten_list_array(rows["positions"])
        self.starts = sizes_to_offsets(self.sizes)
        entries = parent_indices(self.sizes) << 32 | self.positions
        self._entries = np.append(entries, len(self.terms) << 32)

    def next_at(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position >= the given one, or a value past the segment if none."""
        base = list_ids << 32
        return self._entries[np.searchsorted(self._entries, base + positions)] - base


def _search_segment(
    postings: _Postings, documents: pa.Table, items: _ItemBlock, window: int, slop: int
) -> pa.Table:
    item_indices, list_ids, offsets = _candidate_windows(postings, items, window)
    min_frequencies = postings.sizes[list_ids].min(axis=1).astype(np.int64)
    occurrences = [
        _find_occurrences(postings, list_ids[batch], offsets[batch], slop)
        + [[batch.start], [0], [0]]
        for batch in batch_slices(min_frequencies * (slop + 1), _CANDIDATE_BATCH_SIZE)
    ]
    window_ids, starts, ends = np.concatenate(
        [np.zeros((3, 0), np.int64), *occurrences], axis=1
    )

    documents = documents.sort_by("first_word")
    documents = documents.take(
        np.searchsorted(documents["first_word"], starts, "right") - 1
    )
    doc_offsets = documents["first_word"].to_numpy()
    matches = {
        **{name: documents[name] for name in ("segment", "first_word", "doc_id")},
        "item_id": items.ids.take(item_indices[window_ids]),
        "start": starts - doc_offsets,
        "end": ends - doc_offsets,
        "exact": ends - starts == offsets[window_ids, -1] + 1,
    }
    return pa.table(matches).filter(matches["end"] <= documents["n_words"].to_numpy())


def _candidate_windows(
    postings: _Postings, items: _ItemBlock, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each item's distinct windows whose terms all occur in the segment.

    Returns item indices, posting list ids and term offsets. Short windows are padded by repeating
    their last term and offset.
    """
    counts = np.where(items.sizes > 0, np.maximum(items.sizes - window + 1, 1), 0)
    item_indices = parent_indices(counts)
    starts = concat_ranges(sizes_to_offsets(items.sizes)[:-1], counts)
    lengths = np.minimum(items.sizes, window)[item_indices]
    missing_cumsum = sizes_to_offsets(
        ~np.isin(items.terms, postings.terms, assume_unique=True)[items.words]
    )
    candidates = np.flatnonzero(
        missing_cumsum[starts + lengths] == missing_cumsum[starts]
    )

    offsets = np.minimum(np.arange(window), lengths[candidates, None] - 1)
    words = items.words[starts[candidates, None] + offsets]
    dedup_keys = np.column_stack([item_indices[candidates], words])
    _, unique_indices = np.unique(dedup_keys, axis=0, return_index=True)
    list_ids = np.searchsorted(postings.terms, items.terms)[words[unique_indices]]
    return item_indices[candidates[unique_indices]], list_ids, offsets[unique_indices]


def _find_occurrences(
    postings: _Postings, list_ids: np.ndarray, offsets: np.ndarray, slop: int
) -> np.ndarray:
    """Return the window index, start and end of each match, using the earliest end per start."""
    rarest_first = np.argsort(postings.sizes[list_ids], axis=1, kind="stable")
    sorted_list_ids, sorted_offsets = (
        np.take_along_axis(array, rarest_first, 1) for array in (list_ids, offsets)
    )
    sizes = postings.sizes[sorted_list_ids[:, 0]]
    window_ids = parent_indices(sizes)
    anchors = postings.positions[
        concat_ranges(postings.starts[sorted_list_ids[:, 0]], sizes)
    ]
    starts = (anchors - sorted_offsets[window_ids, 0])[:, None] - np.arange(slop + 1)
    window_ids, starts = np.divmod(
        np.unique((window_ids[:, None] << 32 | starts)[starts >= 0]), 1 << 32
    )

    for rank in range(1, list_ids.shape[1]):
        expected_pos = starts + sorted_offsets[window_ids, rank]
        within_slop = (
            postings.next_at(sorted_list_ids[window_ids, rank], expected_pos)
            <= expected_pos + slop
        )
        window_ids = window_ids[within_slop]
        starts = starts[within_slop]

    # Verify term order: terms within slop of their expected positions may still be out of order.
    skipped = np.zeros_like(starts)
    for term_index in range(list_ids.shape[1]):
        expected_pos = starts + offsets[window_ids, term_index]
        skipped = (
            postings.next_at(list_ids[window_ids, term_index], expected_pos + skipped)
            - expected_pos
        )
        within_slop = skipped <= (slop if term_index else 0)
        window_ids = window_ids[within_slop]
        starts = starts[within_slop]
        skipped = skipped[within_slop]
    return np.stack(
        [window_ids, starts, starts + offsets[window_ids, -1] + skipped + 1]
    )
