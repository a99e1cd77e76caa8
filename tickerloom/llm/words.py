"""Vectorized word tokenization of Arrow text columns."""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    batch_slices,
    concat_ranges,
    mix64,
)
from tickerloom.llm.workers import limit_arrow_batch_size, reuse_freed_memory


def build_byte_mask(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table marking the byte values that match the pattern."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Masks of the UTF-8 bytes that count as part of a word. Both include all non-ASCII characters.
NON_SPACE = build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")

_SLICE_BYTES = 1 << 20
_WORDS_PER_CHUNK = 1 << 14
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """The flattened words of a text array, with A-Z lowercased. Null texts have no words.

    ``sizes`` holds the word count of each text.
    """

    def __init__(self, texts: pa.Array, word_byte_mask: bytes = NON_SPACE):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        # Trailing padding allows the last word to be read eight bytes at a time.
        self._data = b" ".join([b"", *texts.to_pylist(), b" " * 8]).lower()
        in_word = np.frombuffer(self._data.translate(word_byte_mask), bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._edges += 1
        text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        self.sizes = np.diff(
            np.searchsorted(self._edges, text_starts, side="right") // 2
        )

    def __len__(self) -> int:
        return len(self._edges) // 2

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        if not len(self):
            return pa.array([], pa.string()), np.zeros(0, np.int32)
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(self._edges) - 1, buffers
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each word, covering all of its bytes."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            values = uint64_view[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            return mix64(values + remaining.view(np.uint64) * GOLDEN_GAMMA)

        hashes = np.empty(len(self), np.uint64)
        for chunk_start in range(0, len(self), _WORDS_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + _WORDS_PER_CHUNK)
            starts = self._edges[0::2][chunk]
            lengths = self._edges[1::2][chunk] - starts
            hashes[chunk] = hash_blocks(starts, lengths)
            long_idx = np.flatnonzero(lengths > 8)
            extra_blocks = (lengths[long_idx] - 1) >> 3
            word_idx, offsets = long_idx.repeat(extra_blocks), 8 * concat_ranges(
                np.ones_like(long_idx), extra_blocks
            )
            np.add.at(
                hashes[chunk],
                word_idx,
                hash_blocks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
            )
        return hashes


def get_byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    reuse_freed_memory()
    for batch in batches:
        for row_slice in batch_slices(
            get_byte_lengths(batch["text"]) + 1, target_bytes
        ):
            yield batch[row_slice]


def map_texts(
    function: Callable[[pa.RecordBatch], np.ndarray | pa.Array],
    result_type: str,
    **columns: Column | str,
) -> Column:
    """Apply a function as an Arrow UDF to small slices of ``text`` and any other input columns."""
    limit_arrow_batch_size(SparkSession.active())
    names = [*columns]

    @F.arrow_udf(result_type)
    def map_slices(*arrays: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch([*arrays], names)])
        return pa.chunked_array([function(batch) for batch in slices]).combine_chunks()

    return map_slices(*columns.values())


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    counts = map_texts(
        lambda batch: TokenizedTexts(batch["text"]).sizes, "long", text=text
    )
    # As a nullable join key, this would add a null filter that reruns the UDF in a second worker.
    return F.coalesce(counts, F.lit(0))
