import base64
import gzip
import hashlib
import zlib
from collections import defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tests.llm.corpora import as_multiset, random_text, table
from tickerloom.llm import queries, warc, warc_records

NOON = datetime(2025, 3, 4, 12, tzinfo=UTC)
RECORD_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def pages(spark, rows):
    return table(spark, rows, page_id="int64", url="string", html="string")


def brute_force(rows, revisit_min_bytes=0):
    ids_by_payload = defaultdict(list)
    for page_id, _, html in sorted(
        rows, key=lambda row: (row[0] is None, -(row[0] or 0))
    ):
        ids_by_payload[(html or "").encode()].append(page_id)
    for payload, page_ids in ids_by_payload.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for i, page_id in enumerate(page_ids):
            is_revisit = i > 0 and len(payload) >= revisit_min_bytes
            type_and_ref = (
                ("revisit", page_ids[0]) if is_revisit else ("response", None)
            )
            yield page_id, len(payload), digest, *type_and_ref


def test_query_matches_brute_force(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir, "pages").collect()
    assert as_multiset(queries.archived_pages(spark, sample_dir)) == as_multiset(
        brute_force(rows)
    )


@pytest.mark.parametrize("revisit_min_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, revisit_min_bytes):
    # Synthetic values that mimic a record terminator and an extra header field.
    rows = [
        (1, "http://a/\r\nWARC-Type: x", "a\r\n\r\nWARC/1.1\r\n\r\n"),
        (2, None, None),
        (3, "", ""),
    ]
    rows += [
        (4, "http://é/🙂", "é🙂\x00"),
        (5, "http://a/long", random_text(0, 400_000)),
    ]
    rows += [(page_id, "http://a/same", "equal") for page_id in (6, 8, 8, 0, None)]
    rows += [(page_id, "http://a/hot", "hot") for page_id in (100, *range(100, 600))]
    output_dir = str(tmp_path / "a folder")
    index_df = warc.write_archives(
        pages(spark, rows), output_dir, NOON, revisit_min_bytes, 20_000
    )
    records_df = warc.read_records(index_df, output_dir)
    assert as_multiset(records_df.select(RECORD_COLUMNS)) == as_multiset(
        brute_force(rows, revisit_min_bytes)
    )
    assert as_multiset(index_df.select("page_id", "url")) == as_multiset(
        row[:2] for row in rows
    )

    records = records_df.collect()
    payloads = {record.record_id: record.payload for record in records}
    assert len(payloads) == len(rows)
    assert as_multiset(
        (record.page_id, payloads[record.refers_to_record or record.record_id])
        for record in records
    ) == as_multiset((page_id, (html or "").encode()) for page_id, _, html in rows)


def test_archive_is_standard_gzipped_warc(spark, tmp_path):
    (entry,) = warc.write_archives(
        pages(spark, [(1, "http://a/", "hi")]), tmp_path, NOON
    ).collect()
    (archive,) = (tmp_path / "archives").iterdir()
    assert (archive.name, 0, archive.stat().st_size) == entry[:3]
    assert gzip.decompress(archive.read_bytes()).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: {entry.record_id}",
        "WARC-Date: 2025-03-04T12:00:00Z",
        "WARC-Target-URI: http://a/",
        "WARC-Payload-Digest: sha1:YIVV7ELYGQTASQUNN5I3FRNPJQF542SC",
        "Page-ID: 1",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 80",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 2",
        "",
        "hi",
        "",
        "",
    ]


def test_plan_reads_coalesces_only_nearby_records(spark):
    rows = [
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 25, 10),
        ("a", 41, 60),
        ("a", 101, 5),
        ("b", 0, 5),
    ]
    selected_df = spark.createDataFrame(rows, "file string, offset long, length long")
    reads_df = warc.plan_reads(selected_df, max_gap=5, max_bytes=100)
    assert as_multiset(
        reads_df.selectExpr("file", "start", "end", "size(records)")
    ) == as_multiset(
        [("a", 0, 35, 3), ("a", 41, 101, 1), ("a", 101, 106, 1), ("b", 0, 5, 1)]
    )


def test_corrupt_record_raises_only_when_selected(spark, tmp_path):
    rows = [
        (page_id, f"http://a/{page_id}", random_text(page_id, 50))
        for page_id in range(12)
    ]
    index_df = warc.write_archives(pages(spark, rows), tmp_path)
    corrupt_entry = index_df.filter("page_id = 5").first()
    # Deliberately corrupt this record.
    with (tmp_path / "archives" / corrupt_entry.file).open("r+b") as archive:
        archive.seek(corrupt_entry.offset + 20)
        archive.write(bytes(30))
    assert (
        warc.read_records(index_df.filter("url != 'http://a/5'"), tmp_path).count()
        == 11
    )
    with pytest.raises(PythonException, match="zlib"):
        warc.read_records(index_df, tmp_path).count()


def test_decode_rejects_truncated_record():
    record = gzip.decompress(warc_records.encode({}, 2, b"hi"))
    with pytest.raises(ValueError, match="whole"):
        warc_records.decode(zlib.compress(record[:-1], wbits=31))


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc.read_records(
        warc.write_archives(pages(spark, []), tmp_path), tmp_path
    ).isEmpty()
