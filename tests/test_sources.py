"""Test readers and sinks: formats, quarantine, idempotent writes and interrupted writes.

All records, including the malformed ones, are synthetic.
"""

import json
from dataclasses import replace
from datetime import datetime

import pytest

from tests import awkward
from tests.comparing import assert_same_rows, run_reference_sql
from tickerloom.operators.history import get_bars_in_range, query_history
from tickerloom.operators.ingest import get_valid_bars
from tickerloom.schemas import BAR_HISTORY_SCHEMA
from tickerloom.sources import payloads
from tickerloom.sources.database import HistoryDatabase
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import Published, MergeOnReadTable, Table

NOTES_SCHEMA = "id int, at timestamp_ntz, note string"
MAY = datetime(2025, 5, 1)
JUNE = datetime(2025, 6, 1)


def notes(spark, *rows):
    return spark.createDataFrame(rows, NOTES_SCHEMA)


def stored(table):
    return sorted(row.note for row in table.read().collect())


def test_append_new_skips_existing_keys(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/notes", NOTES_SCHEMA, ("id", "at"), "at")
    assert stored(table) == []
    table.append_new(notes(spark, (1, MAY, "a"), (None, None, "b")))
    table.append_new(
        notes(spark, (1, MAY, "again"), (None, None, "again"), (1, JUNE, "c"))
    )
    table.append_new(notes(spark))
    assert stored(table) == ["a", "b", "c"]


def test_task_output_of_failed_write_is_never_committed(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/notes", NOTES_SCHEMA, ("id",))
    df = notes(spark, (1, MAY, "a"))
    df.write.parquet(f"{table.path}/_temporary/0/task_202505010000_0001_m_000000")
    table.append_new(df)
    assert stored(table) == ["a"]


def test_seed_resumes_partial_load_and_skips_completed_load(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/notes", NOTES_SCHEMA, ("id",), "at")
    table.append(notes(spark, (1, MAY, "a")))
    table.seed(notes(spark, (1, MAY, "a"), (2, JUNE, "b")))
    table.seed(notes(spark, (3, MAY, "c")))
    assert stored(table) == ["a", "b"]


def test_upsert_keeps_latest_revision(spark, tmp_path):
    table = MergeOnReadTable(
        spark, f"{tmp_path}/notes", NOTES_SCHEMA, ("id",), "at", "month"
    )
    table.upsert(notes(spark, (1, MAY, "a"), (2, JUNE, "b")))
    table.upsert(notes(spark, (1, MAY, "x"), (3, MAY, "c")))
    assert stored(table) == ["b", "c", "x"]
    table.upsert(notes(spark, (1, MAY, "a")))
    assert stored(table) == ["a", "b", "c"]
    table.upsert(notes(spark, (2, JUNE, "a"), (3, MAY, "d")), newer_by=["note"])
    assert stored(table) == ["a", "b", "d"]


def test_writes_and_range_reads_prune_partitions(spark, tmp_path):
    table = MergeOnReadTable(
        spark, f"{tmp_path}/notes", NOTES_SCHEMA, ("id",), "at", "month"
    )
    table.append(notes(spark, (1, MAY, "a"), (2, JUNE, "b")))
    # Add a corrupt file so that any read of the May partition fails.
    corrupt_file = tmp_path / "notes" / "period_start=2025-05-01" / "damaged.parquet"
    corrupt_file.write_text("not Parquet")
    table.append_new(notes(spark, (3, JUNE, "c")))
    for note in "xy":
        table.upsert(notes(spark, (2, JUNE, note)))
    range_df = table.read_between(JUNE, datetime(2025, 9, 1))
    assert sorted(row.note for row in range_df.collect()) == ["c", "y"]
    corrupt_file.unlink()
    assert stored(table) == ["a", "c", "y"]


def test_readers_never_see_uncommitted_version(spark, tmp_path):
    published = Published(spark, str(tmp_path))
    published.write(notes(spark, (1, MAY, "first")))
    with pytest.raises(InterruptedError), published.next_version() as folder:
        notes(spark, (1, MAY, "half")).write.parquet(folder)
        raise InterruptedError
    assert published.read(NOTES_SCHEMA).first().note == "first"
    published.write(notes(spark, (1, MAY, "second")))
    assert [row.note for row in published.read(NOTES_SCHEMA).collect()] == ["second"]


def test_rejected_payloads_include_reason(spark, awkward_dir):
    raw_df = Inputs(spark, awkward_dir).payloads

    def count_rejects_by_reason(parse):
        return dict(parse(raw_df).rejects.groupBy("reason").count().collect())

    assert count_rejects_by_reason(payloads.parse_bar_files) == {
        "no header with the bar columns": 7,
        "wrong number of fields": 2,
        "bad bar_time": 1,
        "bad open_price": 2,
        "bad volume": 2,
    }
    assert count_rejects_by_reason(payloads.parse_quotes) == {"not a JSON object": 8}
    assert count_rejects_by_reason(payloads.parse_news) == {
        "not a JSON array of objects": 8
    }


def test_quote_parser_supports_streaming_input(spark, awkward_dir, tmp_path):
    quotes = payloads.parse_quotes(
        Inputs(spark, awkward_dir).stream("feed_payloads")
    ).rows
    writer = quotes.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/quotes", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    parsed_df = spark.read.parquet(f"{tmp_path}/quotes")
    assert_same_rows(parsed_df, run_reference_sql("quote_payloads_read", awkward_dir))


def test_database_preserves_timestamps_in_dst_gaps_and_overlaps(spark):
    times = [datetime(2024, 11, 3, hour, 30) for hour in (1, 5, 6)]
    times += [datetime(2025, 3, 9, 2, 30), datetime(1500, 1, 1, 23, 59, 59, 999_999)]
    bars = spark.createDataFrame(
        [("A|", ts, *[0.1] * 4, 2**63 - 1) for ts in times], BAR_HISTORY_SCHEMA
    )
    database = HistoryDatabase.of_session(spark)
    database.create()
    database.append_new(bars)
    assert_same_rows(database.read(), bars)


def test_database_load_is_idempotent_on_task_retry(spark, monkeypatch):
    original_insert = HistoryDatabase._insert

    def insert_with_simulated_retry(database, bars):
        original_insert(database, bars.filter("close_price < 3"))
        original_insert(database, bars)

    monkeypatch.setattr(HistoryDatabase, "_insert", insert_with_simulated_retry)
    bars = spark.createDataFrame(awkward.bars("A", range(9)), BAR_HISTORY_SCHEMA)
    database = replace(HistoryDatabase.of_session(spark), connections=1)
    database.create()
    database.append_new(bars)
    assert_same_rows(database.read(), bars)


def test_database_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="table name"):
        HistoryDatabase(spark, "jdbc:none", table="bars; DROP TABLE bars")


def test_query_parameters_are_bound_as_literals(spark, awkward_dir):
    history = Inputs(spark, awkward_dir).history
    for ticker, expected in (
        ("T13", 13),
        ("T13' OR '1' = '1", 0),
        ("t13", 0),
        (":range_end", 0),
    ):
        assert (
            get_bars_in_range(history, ticker, datetime(2000, 1, 1), JUNE).count()
            == expected
        )
    query = "SELECT ticker FROM {history} GROUP BY ticker HAVING count(*) > :bars"
    assert [
        row.ticker for row in query_history(history, query, {"bars": 99}).collect()
    ] == ["BUSY"]


def test_query_preserves_literal_braces(spark, awkward_dir):
    query = """SELECT DISTINCT ticker, '{history} }{' AS text -- isn't {0}
        FROM {history} WHERE ticker RLIKE '^[A-Z]{4}$' AND volume >= :least"""
    actual = query_history(Inputs(spark, awkward_dir).history, query, {"least": 0})
    assert actual.collect() == [("BUSY", "{history} }{")]
