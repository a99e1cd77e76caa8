"""Compute corpus-wide counts of hashed keys and return them to the documents containing the keys.

The counts of all n-grams are as large as the corpus, so they cannot be broadcast, and a join with
a row per token would shuffle many times the corpus size. Instead, documents are partitioned into
blocks of bounded size. Each block sends its distinct keys and local counts to the shards that own
their hash ranges. Each shard sums the counts and returns them in request order, so responses can
omit the keys. There are as many shards as blocks, so both stay small as the corpus grows, and even
the most frequent key costs its shard only one entry per block.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickerloom.llm.arrays import sizes_to_offsets
from tickerloom.llm.words import slice_text_batches
from tickerloom.llm.workers import limit_arrow_batch_size, reuse_freed_memory
from tickerloom.operators.skew import get_shuffle_partitions

# The two lowest bits of each hash are reserved for these flags.
_COUNTED_FLAG = np.uint64(1)
_WORD_FLAG = np.uint64(2)

_LARGE_MESSAGE_THRESHOLD = 1024
_TASKS_PER_PARTITION = 8


@dataclass(frozen=True)
class BlockKeys:
    """The 64-bit hashes to look up for a block, including duplicates.

    Only hashes marked ``counted`` contribute to the counts. Those marked ``is_word`` form the
    vocabulary, whose totals are sent to every block. ``sizes`` is passed through unchanged so the
    caller can map results back to its rows.
    """

    hashes: np.ndarray
    sizes: np.ndarray
    counted: np.ndarray | bool = True
    is_word: np.ndarray | bool = False

    def flagged(self) -> np.ndarray:
        return self.hashes & ~(_COUNTED_FLAG | _WORD_FLAG) | self.is_word * np.uint8(
            _WORD_FLAG
        )


@dataclass(frozen=True)
class BlockCounts:
    """Lookup results for a block: ``counts[places[i]]`` is the corpus count of its i-th hash.

    ``keys`` holds the block's distinct keys in ascending order. ``total_words`` and
    ``distinct_words`` are the total and distinct numbers of counted words in the corpus.
    """

    sizes: np.ndarray
    places: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    total_words: int
    distinct_words: int


def map_with_counts(
    documents: DataFrame,
    extract_keys: Callable[[pa.Table], BlockKeys],
    transform_block: Callable[[pa.Table, BlockCounts], pa.Table],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply ``transform_block`` to each block of documents and the corpus counts of its keys.

    A block is a table with the documents' columns, where ``text`` is UTF-8 bytes and null text is
    empty. Block assignment depends only on row content, so a retried task rebuilds the same block.

    A task needs about 50 bytes of memory per hash in its block. Blocks hold ``block_bytes`` of
    text, or ten times the square root of the corpus size in bytes if that is larger (100 MB for
    100 TB), so that each block has a few dozen keys per shard.
    """
    limit_arrow_batch_size(documents.sparkSession)
    (total_bytes,) = documents.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)
    ).first()
    cores = documents.sparkSession.sparkContext.defaultParallelism
    block_bytes = max(block_bytes, 10 * math.isqrt(total_bytes or 0))
    num_blocks = max(math.ceil((total_bytes or 0) / block_bytes), cores)
    num_tasks = min(
        num_blocks, _TASKS_PER_PARTITION * get_shuffle_partitions(documents)
    )

    def repartition_and_group(df: DataFrame, column: str) -> GroupedData:
        return df.repartitionById(num_tasks, column).groupBy(column)

    def request_counts(block: pa.Table) -> pa.Table:
        reuse_freed_memory()
        return _build_count_requests(
            block["block"][0],
            extract_keys(_map_text_column(block, _decompress)),
            num_blocks,
        )

    def apply_counts(block: pa.Table, responses: pa.Table) -> pa.Table:
        reuse_freed_memory()
        block = _map_text_column(block, _decompress)
        return transform_block(block, _counts(extract_keys(block), responses))

    blocks = documents.withColumns(
        {
            "block": F.pmod(F.xxhash64(*documents.columns), num_blocks).cast("int"),
            "text": F.coalesce("text", F.lit("")).cast("binary"),
        }
    )
    blocks = blocks.mapInArrow(_compress_texts, blocks.schema)
    requests = repartition_and_group(blocks, "block").applyInArrow(
        request_counts, "sender int, shard int, keys binary, counts binary"
    )
    responses = repartition_and_group(requests, "shard").applyInArrow(
        _build_count_responses,
        "sender int, shard int, counts binary, total_words long, distinct_words long",
    )
    return (
        repartition_and_group(blocks, "block")
        .cogroup(repartition_and_group(responses, "sender"))
        .applyInArrow(apply_counts, schema)
    )


def _build_count_requests(
    sender: pa.Scalar, block_keys: BlockKeys, num_shards: int
) -> pa.Table:
    entries = block_keys.flagged() | block_keys.counted
    entries.sort()
    cumulative_counts = sizes_to_offsets(entries & _COUNTED_FLAG > 0)
    entries &= ~_COUNTED_FLAG
    run_starts = np.flatnonzero(_differs_from_previous(entries))
    keys = entries[run_starts]
    counts = np.diff(cumulative_counts[run_starts], append=cumulative_counts[-1])
    split_indices = np.searchsorted(
        keys, np.arange(1, num_shards, dtype=np.uint64) * ((2**64 - 1) // num_shards)
    )
    deltas = (
        np.diff(part, prepend=np.uint64(0)) for part in np.split(keys, split_indices)
    )
    return pa.table(
        {
            "sender": pa.repeat(sender, num_shards),
            "shard": np.arange(num_shards, dtype=np.int32),
            "keys": [_compress_numbers(part) for part in deltas],
            "counts": [
                _compress_numbers(part) for part in np.split(counts, split_indices)
            ],
        }
    )


def _build_count_responses(requests: pa.Table) -> pa.Table:
    reuse_freed_memory()
    requested_keys = [
        np.cumsum(deltas) for deltas in _decompress_numbers(requests["keys"])
    ]
    split_indices = sizes_to_offsets([len(part) for part in requested_keys])[1:-1]
    keys, inverse = _unique_with_inverse(np.concatenate(requested_keys))
    counts = np.bincount(
        inverse, np.concatenate(_decompress_numbers(requests["counts"]))
    )
    counts = counts.astype(np.uint64)
    word_counts = counts[keys & _WORD_FLAG > 0]
    return pa.table(
        {
            "sender": requests["sender"],
            "shard": requests["shard"],
            "counts": [
                _compress_numbers(counts[part])
                for part in np.split(inverse, split_indices)
            ],
            "total_words": np.full(len(requests), word_counts.sum(), np.int64),
            "distinct_words": np.full(
                len(requests), np.count_nonzero(word_counts), np.int64
            ),
        }
    )


def _counts(block_keys: BlockKeys, responses: pa.Table) -> BlockCounts:
    keys, inverse = _unique_with_inverse(block_keys.flagged())
    counts = np.concatenate(
        _decompress_numbers(responses.sort_by("shard")["counts"])
    ).view(np.int64)
    if len(counts) != len(keys):
        raise RuntimeError("The documents changed while they were being counted")
    totals = (
        int(responses[name].to_numpy().sum())
        for name in ("total_words", "distinct_words")
    )
    return BlockCounts(block_keys.sizes, inverse, keys, counts, *totals)


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique(keys, return_inverse=True)``, optimised for uniformly distributed keys.

    Sorting values is several times faster than an argsort, so each key's index is packed into its
    lowest bits. The few keys that this leaves out of order are cheap to fix with a second sort.
    """
    key_range = int(np.ptp(keys)) if len(keys) else 0
    index_bits = len(keys).bit_length()
    order = keys - keys.min(initial=2**64 - 1)
    order >>= max(key_range.bit_length() + index_bits - 64, 0)
    order <<= index_bits
    order |= np.arange(len(keys), dtype=np.uint32)
    order.sort()
    order = order.astype(np.int32) & (1 << index_bits) - 1
    keys = keys[order]
    if np.any(keys[1:] < keys[:-1]):
        order = order[np.argsort(keys, kind="stable")]
        keys.sort(kind="stable")
    is_first = _differs_from_previous(keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return keys[is_first], inverse


def _compress(*parts: bytes | np.ndarray) -> bytes:
    frames = (pa.compress(part, "zstd", asbytes=True) for part in parts)
    return b"".join([sum(map(len, parts)).to_bytes(4), *frames])


def _decompress(packed: bytes) -> bytes:
    return pa.decompress(packed[4:], int.from_bytes(packed[:4]), "zstd", asbytes=True)


def _compress_numbers(numbers: np.ndarray) -> bytes:
    """Compress 64-bit integers as byte planes, so that unused high bytes take almost no space.

    In a large message, each plane gets its own Zstandard frame and thus its own entropy table.
    """
    planes = numbers.view(np.uint8).reshape(-1, 8).T.copy()
    return _compress(
        *(planes if len(numbers) > _LARGE_MESSAGE_THRESHOLD else [planes.ravel()])
    )


def _decompress_numbers(messages: pa.ChunkedArray) -> list[np.ndarray]:
    planes = (
        np.frombuffer(_decompress(message), np.uint8)
        for message in messages.to_pylist()
    )
    return [
        np.stack(plane.reshape(8, -1), axis=1).ravel().view(np.uint64)
        for plane in planes
    ]


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress ``text`` with Zstandard, as the LZ4 shuffle codec leaves it nearly twice as large."""
    return (_map_text_column(batch, _compress) for batch in slice_text_batches(batches))


def _map_text_column(
    table: pa.Table | pa.RecordBatch, convert: Callable[[bytes], bytes]
):
    texts = pa.array([convert(text) for text in table["text"].to_pylist()], pa.binary())
    return table.set_column(
        table.schema.get_field_index("text"), table.schema.field("text"), texts
    )
