"""Test that input scans are minimized without changing results.

All quotes, alerts and email addresses are synthetic.
"""

from datetime import datetime

import pytest

from tests import awkward
from tests.comparing import assert_same_rows
from tickerloom.operators.alerts import MOVE_FIELDS, replay_poll_moves
from tickerloom.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    fan_out_to_subscribers,
)
from tickerloom.schemas import QUOTE_TICKS_SCHEMA, REPORT_RECIPIENTS_SCHEMA
from tickerloom.sources.inputs import Inputs
from tickerloom.streaming.alerts import PriceMonitor
from tickerloom.streaming.refresh import ReportRefresh


def at(hour, minute=0):
    return datetime(2025, 3, 10, hour, minute)


# Includes duplicates, a late quote, and null prices, tickers and timestamps. Only BUSY is hot.
QUOTES = [
    (seq, ticker, time, price, None, None, None)
    for seq, ticker, time, price in [
        (1, "BUSY", at(9), 100.0),
        *[(2, "BUSY", at(10, 30), 150.0)] * 3,
        (3, "BUSY", at(10, 10), 1.0),
        (4, "BUSY", at(11), None),
        (5, "BUSY", at(12), 75.0),
        (6, None, at(9), 10.0),
        *[(7, None, at(10), 20.0)] * 5,
        (8, "T20", None, 4.0),
        (9, "T20", at(10), 5.0),
    ]
]


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with automatic broadcast joins disabled and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS_SETTING, "4")
    return session


def with_scan_counter(df):
    """Return a DataFrame with the same rows and a function that reports its scan count."""
    rows_scanned = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_scanned.value / df.count()


def make_alerts(session, keys):
    rows = [
        (report_id, ticker, seq, at(9), 1.0, 2.0, 100.0)
        for report_id, ticker, seq in keys
    ]
    return session.createDataFrame(rows, f"report_id bigint, {MOVE_FIELDS}")


@pytest.fixture
def recipients(session):
    addresses_by_report = {
        1: ["a@example.org"],
        2: [None, ""],
        3: None,
        None: ["b@example.org"],
    }
    rows = [
        (report_id, "desk@example.org", to)
        for report_id, to in addresses_by_report.items()
    ]
    return session.createDataFrame(rows, REPORT_RECIPIENTS_SCHEMA)


def test_replay_scans_hot_ticker_quotes_once(session):
    quotes, get_scan_count = with_scan_counter(
        session.createDataFrame(QUOTES, QUOTE_TICKS_SCHEMA)
    )
    assert HotKeys.of(session.createDataFrame(QUOTES, QUOTE_TICKS_SCHEMA)).counts == {
        "BUSY": 7
    }
    replay_poll_moves(quotes).collect()
    assert get_scan_count() == 3


def test_replay_handles_edge_cases_and_empty_input(session):
    moves = replay_poll_moves(session.createDataFrame(QUOTES, QUOTE_TICKS_SCHEMA))
    actual = moves.select("seq", "ticker", "move_pct").collect()
    assert sorted(actual) == [
        (2, "BUSY", 50),
        (5, "BUSY", -50),
        (7, None, 100),
        (9, "T20", 25),
    ]
    assert replay_poll_moves(session.createDataFrame([], QUOTE_TICKS_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    ("sizes", "hot"),
    [
        ({"A": 30, "B": 5, "C": 4}, {"A": 30, "B": 5}),
        ({"A": 30, "B": 5, "": 20, None: 200}, {"A": 30, "": 20}),
        ({"A": 30}, {"A": 30}),
        ({None: 30}, {}),
        ({"A": 4, "B": 4}, {}),
        (dict.fromkeys("ABCDEFGHIJKLMNO", 32), dict.fromkeys("ABCDEFGHIJKLMNO", 32)),
    ],
)
def test_single_scan_hot_key_detection_matches_default(session, sizes, hot):
    tickers = [(ticker,) for ticker, size in sizes.items() for _ in range(size)]
    df, get_scan_count = with_scan_counter(
        session.createDataFrame(tickers, "ticker string")
    )
    assert HotKeys.of(df, costly=True).counts == hot
    assert get_scan_count() == 1
    assert HotKeys.of(df).counts == hot


def test_fan_out_scans_subscribers_once_and_matches_inner_join(session):
    subscriber_rows = [
        *(("A", reader) for reader in range(9)),
        ("A", 1),
        ("B", None),
        (None, 2),
        ("", 3),
    ]
    subscribers = session.createDataFrame(subscriber_rows, "ticker string, reader int")
    events = session.createDataFrame(
        [("A", 1), ("A", 1), ("B", 2), (None, 3), ("", 4)], "ticker string, event int"
    )
    instrumented_df, get_scan_count = with_scan_counter(subscribers)
    assert_same_rows(
        fan_out_to_subscribers(events, instrumented_df),
        subscribers.join(events, "ticker"),
    )
    assert get_scan_count() == 1
    assert fan_out_to_subscribers(events, subscribers.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("quotes", "moves"), [(QUOTES, [(2, 50), (5, -50), (9, 25)]), ([], [])]
)
def test_monitor_handles_edge_cases_and_empty_input(session, tmp_path, quotes, moves):
    watchlists = [
        (0, "busy,BUSY,,t20", False, True, 25.0),
        (1, "busy", False, True, None),
    ]
    tables = {
        **awkward.generate_tables(),
        "quote_ticks": quotes,
        "watchlists": watchlists,
    }
    inputs = Inputs(session, awkward.write_tables(tmp_path, tables))
    monitor = PriceMonitor(inputs, f"{tmp_path}/job")
    monitor.catch_up()
    monitor.finish()
    assert sorted(monitor.result().select("seq", "move_pct").collect()) == moves
    assert monitor.outbox.read().count() == len(moves)


@pytest.mark.parametrize("job_type", [PriceMonitor, ReportRefresh])
def test_micro_batch_is_scanned_once_each_for_counts_hot_keys_and_other_keys(
    session, awkward_dir, tmp_path, job_type
):
    batch, get_scan_count = with_scan_counter(
        session.createDataFrame(QUOTES, QUOTE_TICKS_SCHEMA)
    )
    job_type(Inputs(session, awkward_dir), str(tmp_path)).process(batch, 0)
    assert get_scan_count() == 3


@pytest.mark.parametrize(
    ("quotes", "prices"),
    [
        (QUOTES, {"BUSY": [100, 150, None, 75], "T20": [4, 5]}),
        ([], {}),
    ],
)
def test_refresh_handles_edge_cases_and_empty_input(session, tmp_path, quotes, prices):
    tables = {**awkward.generate_tables(), "quote_ticks": quotes}
    inputs = Inputs(session, awkward.write_tables(tmp_path, tables))
    refreshes = (
        ReportRefresh(inputs, f"{tmp_path}/job").catch_up().orderBy("ticker", "tick_ts")
    )
    expected = [
        (ticker, price) for ticker, hourly in prices.items() for price in hourly
    ]
    assert refreshes.select("ticker", "price").collect() == expected
