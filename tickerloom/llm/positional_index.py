"""A positional inverted index of a corpus, stored as a Parquet table.

The index is partitioned by document into segments of bounded size. Word positions start at 0 in
each segment. A segment has one row per ``term`` with its ``positions``, and one row per document
with the position of its ``first_word``. Building the index therefore needs no shuffle, and the
postings of even the most frequent word are distributed across all segments.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.arrays import sizes_to_offsets, to_list_array
from tickerloom.llm.joins import text_hash
from tickerloom.llm.words import ALPHANUMERIC, TokenizedTexts, slice_text_batches
from tickerloom.llm.workers import limit_arrow_batch_size

SEGMENT_BYTES = 8 << 20

# Hashes and positions are unique within a segment, so dictionary encoding would only add overhead.
# Limit the row group size because writers and readers hold a whole row group in memory.
_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false", "parquet.block.size": 8 << 20}
_INDEX_SCHEMA = """segment long, term long, positions array<int>,
    doc_id long, text_hash long, first_word long, n_words long"""


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index stored at ``path``, built once and reusable across searches."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls, documents: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index every word of the documents (``doc_id``, ``text``) at ``path``, which must not exist.

        Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased. A
        term is the 64-bit hash of a word.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment = TaskContext.get().partitionId() << 32
            for segment, batch in enumerate(
                slice_text_batches(batches, segment_bytes), first_segment
            ):
                yield from _build_segment_rows(segment, batch).to_batches()

        limit_arrow_batch_size(documents.sparkSession)
        texts = documents.select(F.col("doc_id").cast("long"), text_hash(), "text")
        texts.mapInArrow(index_partition, _INDEX_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)
        return cls(documents.sparkSession, path)

    @property
    def postings(self) -> DataFrame:
        """Posting lists: one row per ``segment`` and ``term``, with ascending ``positions``."""
        return (
            self._rows()
            .filter("term IS NOT NULL")
            .select("segment", "term", "positions")
        )

    @property
    def documents(self) -> DataFrame:
        """Document metadata: ``segment``, ``doc_id``, ``text_hash``, ``first_word``, ``n_words``."""
        rows = self._rows().filter("n_words IS NOT NULL")
        return rows.select("segment", "doc_id", "text_hash", "first_word", "n_words")

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(self.path)


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of term hashes and the number of terms in each text."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    return words.hashes().view(np.int64), words.sizes


def _build_segment_rows(segment: int, batch: pa.RecordBatch) -> pa.Table:
    terms, sizes = extract_terms(batch["text"])
    encoded = pa.array(terms).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(codes << 32 | np.arange(len(codes))).astype(np.int32)
    postings = {
        "term": encoded.dictionary,
        "positions": to_list_array(positions, np.bincount(codes)),
    }
    documents = {name: batch[name] for name in ("doc_id", "text_hash")}
    documents |= {"first_word": sizes_to_offsets(sizes)[:-1], "n_words": sizes}
    rows = pa.concat_tables(
        [pa.table(postings), pa.table(documents)], promote_options="default"
    )
    return rows.add_column(0, "segment", pa.repeat(segment, len(rows)))
