"""Test that streams match their reference SQL regardless of batching, restarts or redelivery."""

from datetime import datetime, timedelta
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests import awkward
from tickerloom.operators.quotes import quote_indicators
from tickerloom.schemas import INDICATOR_COLUMNS
from tickerloom.sources.inputs import Inputs
from tickerloom.streaming.alerts import PriceAlerts
from tickerloom.streaming.news import NewHeadlines
from tickerloom.streaming.quotes import LiveIndicators
from tickerloom.streaming.refresh import ReportRefresh

NOON = datetime(2025, 3, 10, 12)


def split_feed_batches(source):
    """Split the edge-case feed into three batches in arrival order."""
    rows = awkward.generate_tables()[source]
    if source == "bar_feed":
        by_day = groupby(
            sorted(rows, key=lambda row: row[1]), key=lambda row: row[1].date()
        )
        return [list(day_rows) for _, day_rows in by_day]
    rows.sort(key=lambda row: row[0])
    return [rows[:15], rows[15 : len(rows) // 2], rows[len(rows) // 2 :]]


def inputs_with_empty_feeds(spark, folder, *sources):
    """Write and return the edge-case inputs, leaving the given feeds empty."""
    tables = {**awkward.generate_tables(), **dict.fromkeys(sources, [])}
    return Inputs(spark, awkward.write_tables(folder, tables))


def quote(seq, minutes, price):
    return (seq, "T20", NOON + timedelta(minutes=minutes), price, None, None, None)


def run_with_restart_and_duplicates(job_type, spark, folder):
    """Run several micro-batches, then restart with the last one replayed and duplicate input."""
    source = job_type.source
    inputs = inputs_with_empty_feeds(spark, folder, source)
    output = f"{folder}/job"
    first, second, third = split_feed_batches(source)
    for rows in (first, second):
        awkward.append_file(folder, source, rows)
    job_type(inputs, output).catch_up(files_per_batch=1)
    for commit in ("2", ".2.crc"):
        Path(output, "checkpoint", "commits", commit).unlink()
    awkward.append_file(folder, source, second + third)
    job = job_type(inputs, output)
    job.catch_up()
    job.finish()
    return job


def test_missing_feed_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        PriceAlerts(Inputs(spark, str(tmp_path)), f"{tmp_path}/job").catch_up()


def test_alert_baseline_updates_on_every_price(spark, tmp_path):
    job = PriceAlerts(
        inputs_with_empty_feeds(spark, tmp_path, "quote_ticks"),
        f"{tmp_path}/job",
        threshold=25,
    )
    prices = [100.0, None, 125.0, 140.0, 160.0, 80.0, 0.00001, 50.0]
    quotes = [quote(seq, seq, price) for seq, price in enumerate(prices)]
    for batch in (quotes[:2], quotes[2:]):
        awkward.append_file(tmp_path, "quote_ticks", batch)
        alerts = job.catch_up()
    assert {row.seq: row.move_pct for row in alerts.collect()} == {
        2: 25,
        5: -50,
        6: -100,
    }


def test_refresh_picks_up_new_bars_and_news(spark, tmp_path):
    job = ReportRefresh(
        inputs_with_empty_feeds(spark, tmp_path, "quote_ticks", "news_feed"),
        f"{tmp_path}/job",
    )
    awkward.append_file(tmp_path, "quote_ticks", [quote(1, 0, 10.0)])
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        awkward.append_file(
            tmp_path,
            "bar_history",
            awkward.bars("T20", range(10), datetime(2025, 3, 11)),
        )
        awkward.append_file(
            tmp_path,
            "news_feed",
            [(1, "T20", NOON, [{"title": "Slump", "link": None}])],
        )
        awkward.append_file(tmp_path, "quote_ticks", [quote(2, 60, 11.0)])
        query.processAllAvailable()
    finally:
        query.stop()
    first, second = job.result().orderBy("tick_ts").collect()
    assert (first.heading, first.sentiment) == ("─── UPDATE 13:00:00 ───", "Neutral")
    assert (second.heading, second.sentiment) == ("─── UPDATE 14:00:00 ───", "Negative")
    assert first.forecast_price is None and second.forecast_price is not None


def test_live_indicators_match_batch_for_hot_ticker(spark, tmp_path):
    inputs = inputs_with_empty_feeds(spark, tmp_path, "quote_ticks")
    quotes = [quote(seq, seq // 100, 50.0 + seq * 7 % 13) for seq in range(50_000)]
    awkward.append_file(tmp_path, "quote_ticks", quotes)
    (actual,) = LiveIndicators(inputs, f"{tmp_path}/job").catch_up().collect()
    (expected,) = quote_indicators(inputs.quotes).filter("seq = 49999").collect()
    assert actual.quotes == 50_000
    assert [actual[name] for name in INDICATOR_COLUMNS] == pytest.approx(
        [expected[name] for name in INDICATOR_COLUMNS]
    )


def test_refresh_does_not_reread_unchanged_bars_or_news(spark, tmp_path):
    folder = tmp_path / "a 100% odd folder"
    inputs = inputs_with_empty_feeds(spark, folder, "quote_ticks")
    awkward.append_file(folder, "quote_ticks", [quote(1, 0, 10.0)])
    first = ReportRefresh(inputs, f"{tmp_path}/job").catch_up().first()
    # Corrupt these files so that any read of them fails.
    for table in ("bar_history", "bar_feed", "news_feed"):
        Path(inputs.path(table), "0.parquet").write_bytes(bytes(100))
    awkward.append_file(folder, "quote_ticks", [quote(2, 1, 11.0)])
    (second,) = ReportRefresh(inputs, f"{tmp_path}/job").catch_up().collect()
    assert first.rsi is not None
    assert second.asDict() == first.asDict() | {"price": 11.0}


def test_new_story_does_not_scan_earlier_story_partitions(spark, tmp_path):
    job = NewHeadlines(
        inputs_with_empty_feeds(spark, tmp_path, "news_feed"), f"{tmp_path}/job"
    )
    old, new = ({"title": "Rally", "link": link} for link in ("old", "new"))
    awkward.append_file(tmp_path, "news_feed", [(1, "A", NOON, [old])])
    job.catch_up()
    (data_file,) = Path(job.stories.path).rglob("*.parquet")
    content = data_file.read_bytes()
    # Corrupt this file so that any read of it fails.
    data_file.write_bytes(bytes(len(content)))
    awkward.append_file(
        tmp_path, "news_feed", [(2, "A", NOON + timedelta(days=400), [old, new])]
    )
    stories = job.catch_up()
    data_file.write_bytes(content)
    assert sorted(stories.select("link", "fetch_id").collect()) == [
        ("new", 2),
        ("old", 1),
    ]


def test_out_of_order_quotes_are_counted_and_old_state_is_deleted(spark, tmp_path):
    job = PriceAlerts(
        inputs_with_empty_feeds(spark, tmp_path, "quote_ticks"), f"{tmp_path}/job"
    )
    for batch_seqs in ([5], [2, 3, 6], [7], [8]):
        awkward.append_file(
            tmp_path, "quote_ticks", [quote(seq, seq, 10.0) for seq in batch_seqs]
        )
    job.catch_up(files_per_batch=1)
    assert job.state.skipped.read().collect() == [(2, "T20", 2)]
    assert len(list(Path(job.state.path).glob("batch=*"))) == 3
