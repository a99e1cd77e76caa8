"""WARC archives with a Parquet index for random access.

The writer stores the file, offset, length, URL and digest of every record in a Parquet table.
A reader selects from that table with any filter or join. The selected records are then sorted by
offset and coalesced into a few large byte ranges, and only those ranges are fetched.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm import warc_records
from tickerloom.llm.joins import flag_bloom_matches, skew_safe_left_join
from tickerloom.llm.workers import limit_arrow_batch_size
from tickerloom.operators.skew import get_shuffle_partitions
from tickerloom.sources import folders
from tickerloom.workspace import checkpointed

_INDEX_SCHEMA = """file string, offset long, length long, url string, payload_digest string,
    page_id long, record_type string, record_id string"""
_RECORD_SCHEMA = """page_id long, url string, record_type string, record_id string, payload_bytes long,
    payload_digest string, refers_to long, refers_to_record string, payload binary"""
_ROWS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_min_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Archive each row (``page_id``, ``url``, ``html``) under a new folder, and return the index.

    Payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the largest id is
    written as the ``response`` and the rest as ``revisit`` records. Null ids sort lowest, and only
    one copy of a duplicate row is the response. Null HTML becomes an empty payload. The target URI
    is ``about:blank`` if the URL is missing, and spaces and control characters are replaced with
    ``%20``; the index keeps the original URL. Other columns are ignored, and empty input produces
    an empty index.

    The folder must be on a filesystem that PyArrow can also access. Each archive is renamed to a
    content-based name only once complete, and the index lists only archives from successful tasks,
    so executor loss cannot corrupt or duplicate an indexed record.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    archives_uri = folders.qualify_path(spark, f"{folder}/archives")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = _rows(batches)
        for first_capture in captures:
            entries = _write_archive(
                chain([first_capture], captures), archives_uri, date, archive_bytes
            )
            yield pa.RecordBatch.from_pylist(entries, schema)

    index = _build_captures(pages, date, revisit_min_bytes).mapInArrow(
        write_partition, _INDEX_SCHEMA
    )
    index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index under a folder, with one row per WARC record."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def plan_reads(
    index_rows: DataFrame, max_gap: int = 64 << 10, max_bytes: int = 4 << 20
) -> DataFrame:
    """Coalesce index rows into byte ranges to read: ``file``, ``start``, ``end``, ``records``.

    Records are read together if the gap between them is at most ``max_gap`` bytes. A range
    exceeds ``max_bytes`` by no more than its last record, so a large file is read by many tasks.
    """
    split_keys = ["file", "stretch"]
    offset_window = Window.partitionBy(*split_keys).orderBy("offset")
    gap = F.col("offset") - F.lag("end").over(offset_window)
    return (
        index_rows.select(
            "file", "offset", (F.col("offset") + F.col("length")).alias("end")
        )
        .withColumn("stretch", F.floor(F.col("offset") / max_bytes))
        # Index rows are tiny compared with their records, so Spark must not coalesce the partitions.
        .repartition(get_shuffle_partitions(index_rows), *split_keys)
        .withColumn("is_far", gap > max_gap)
        .withColumn("range", F.count_if("is_far").over(offset_window))
        .groupBy(*split_keys, "range")
        .agg(
            F.min("offset").alias("start"),
            F.max("end").alias("end"),
            F.collect_list(F.struct("offset", "end")).alias("records"),
        )
        .select("file", "start", "end", "records")
    )


def read_records(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read the WARC record referenced by each given row of a folder's index.

    A response includes its ``payload``, which is verified against its digest. A revisit has no
    payload but references the original page and record. Size and digest describe the full payload.
    """
    archives_uri = folders.qualify_path(index_rows.sparkSession, f"{folder}/archives")
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(archives_uri)
        for byte_range in _rows(batches):
            start = byte_range["start"]
            with fs.open_input_file(f"{root}/{byte_range['file']}") as archive:
                data = archive.read_at(byte_range["end"] - start, start)
            members = (
                data[span["offset"] - start : span["end"] - start]
                for span in byte_range["records"]
            )
            yield pa.RecordBatch.from_pylist(
                [_parse_record(member) for member in members], schema
            )

    return plan_reads(index_rows).mapInArrow(read_partition, _RECORD_SCHEMA)


def _build_captures(pages: DataFrame, date: str, revisit_min_bytes: int) -> DataFrame:
    """Assign each page a record id and link each revisit to its ``original``.

    Only pages that the Bloom filter flags as possible duplicates are shuffled.
    """
    target_uri = F.regexp_replace(F.nullif("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    payloads = pages.select(
        "url",
        F.struct(
            F.col("page_id").cast("long").alias("id"),
            F.coalesce(target_uri, F.lit("about:blank")).alias("target"),
        ).alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumns(
        {"sha1": F.unhex(F.sha1("payload")), "payload_bytes": F.length("payload")}
    )
    duplicate_groups = checkpointed(
        payloads.groupBy("sha1")
        .agg(F.max("page").alias("response"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    flagged = flag_bloom_matches(payloads, duplicate_groups.select("sha1"))
    row_number = F.row_number().over(Window.partitionBy("sha1", "page").orderBy("url"))
    candidates = skew_safe_left_join(
        flagged.where("suspect"), duplicate_groups, "sha1", "copies", F.xxhash64("page")
    )
    unique_pages = flagged.where("NOT suspect").withColumn("repeat", F.lit(1))

    def build_record_id(page_column: str, occurrence: Column) -> Column:
        digest = F.md5(
            F.to_json(
                F.struct(
                    F.lit(date), "sha1", f"{page_column}.*", occurrence.alias("repeat")
                )
            )
        )
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    is_duplicate = (F.col("page") != F.col("response")) | (F.col("repeat") > 1)
    is_revisit = is_duplicate & (F.col("payload_bytes") >= revisit_min_bytes)
    original = F.col("response").withField(
        "record_id", build_record_id("response", F.lit(1))
    )
    return unique_pages.unionByName(
        candidates.withColumn("repeat", row_number), True
    ).select(
        "url",
        "sha1",
        "payload_bytes",
        F.col("page")
        .withField("record_id", build_record_id("page", F.col("repeat")))
        .alias("page"),
        F.when(is_revisit, original).alias("original"),
        "payload",
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()


def _write_archive(
    captures: Iterable[dict], archives_uri: str, date: str, archive_bytes: int
) -> list[dict]:
    """Write captures until the archive reaches ``archive_bytes``, and return their index rows."""
    fs, root = FileSystem.from_uri(archives_uri)
    fs.create_dir(root)
    temp_path = f"{root}/.{uuid.uuid4().hex}.open"
    entries = []
    offset = 0
    content_hash = hashlib.sha1()
    with fs.open_output_stream(temp_path, compression=None) as archive:
        for capture in captures:
            member, entry = _encode_record(capture, date)
            archive.write(member)
            content_hash.update(member)
            entries.append(entry | {"offset": offset, "length": len(member)})
            offset += len(member)
            if offset >= archive_bytes:
                break
    filename = (
        f"{TaskContext.get().partitionId():05}-{content_hash.hexdigest()}.warc.gz"
    )
    fs.move(temp_path, f"{root}/{filename}")
    return [entry | {"file": filename} for entry in entries]


def _encode_record(capture: dict, date: str) -> tuple[bytes, dict]:
    page = capture["page"]
    original = capture["original"]
    entry = {
        "url": capture["url"],
        "payload_digest": warc_records.encode_base32(capture["sha1"]),
        "page_id": page["id"],
        "record_type": "revisit" if original else "response",
        "record_id": page["record_id"],
    }
    fields = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["target"],
        "WARC-Payload-Digest": f"sha1:{entry['payload_digest']}",
        "Page-ID": page["id"],
    }
    if original:
        fields |= {
            "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["target"],
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["id"],
        }
    payload = b"" if original else capture["payload"]
    return warc_records.encode(fields, capture["payload_bytes"], payload), entry


def _parse_record(member: bytes) -> dict:
    fields, payload_bytes, payload = warc_records.decode(member)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and warc_records.payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "payload_bytes": payload_bytes,
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload if is_response else None,
    }
