"""Small synthetic cases checked against hand-computed results, not a reference implementation."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from tests import awkward
from tests.comparing import QUERIES


def day(offset, hour=0):
    return datetime(2024, 1, 1) + timedelta(days=offset, hours=hour)


def make_bar_row(seq, run_day, bar_day, close, ticker="A"):
    return (
        seq,
        day(run_day),
        ticker,
        f"{day(bar_day):%Y-%m-%d}",
        close,
        close,
        close,
        close,
        100,
    )


def quote(seq, ts, price, ticker="A", change=None):
    return (seq, ticker, ts, price, None, None, change)


def make_news_row(fetch_id, ts, title, ticker="A"):
    return (fetch_id, ticker, ts, [{"title": title, "link": "l"}])


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, columns, **tables):
        input_dir = awkward.write_tables(
            tmp_path, {"sentiment_lexicon": awkward.LEXICON, **tables}
        )
        column_names = columns.split()
        return [
            tuple(row)
            for row in QUERIES[query_name](spark, input_dir)
            .select(column_names)
            .sort(column_names)
            .collect()
        ]

    return run_query


def test_quote_is_readable_iff_payload_is_single_json_object(run):
    expected_by_payload = {
        '{"currentPrice":5}], "x": [1': (False, None),
        '{"currentPrice":5}], "closed": true} junk': (False, None),
        '{"currentPrice":5}, {"seal": 1}]} junk': (False, None),
        '{"currentPrice":5}], "items": [{"currentPrice":6}': (False, None),
        '{"currentPrice":5, "a": "open': (False, None),
        '{"currentPrice":{"a":1,"a":2},"previousClose":3}': (True, 3),
        '{"currentPrice":[{"a":1,"a":2},{"previousClose":9}]}': (True, None),
        '{"seal":[],"currentPrice":"5","previous\\u0043lose":2e0}': (True, 2),
        '{"a":"' + '\\"' * 50_000 + '","currentPrice":7}': (True, 7),
    }
    payloads = [
        (payload_id, "quote", "A", day(0), text)
        for payload_id, text in enumerate(expected_by_payload)
    ]
    actual = run(
        "quote_payloads_read", "payload_id readable price", feed_payloads=payloads
    )
    assert [row[1:] for row in actual] == [*expected_by_payload.values()]


def test_news_is_parsed_iff_payload_is_single_json_array(run):
    texts = [
        '[{"title":"a"}]], "x": [1',
        '[{"title":"a"}], []]} junk',
        '[{"title":{"a":1,"a":2},"link":"l"},{"title":"b"}]',
        '[{"title":5,"link":"5"},{"title":"_","link":""}]',
    ]
    payloads = [
        (payload_id, "news", "A", day(0), text) for payload_id, text in enumerate(texts)
    ]
    assert run(
        "news_payloads_read", "payload_id pos title link", feed_payloads=payloads
    ) == [
        (2, 1, None, "l"),
        (2, 2, "b", None),
        (3, 1, None, "5"),
        (3, 2, "_", ""),
    ]


def test_volume_quantiles_preserve_integers_beyond_double_precision(run):
    volume = 9_007_199_254_740_995
    bars = [
        ("A", day(0), 1.0, 1.0, 1.0, 1.0, volume),
        ("A", day(40), 1.0, 1.0, 1.0, 1.0, 2**63 - 2),
    ]
    actual = run("volume_quantiles_approx", "p50 p90 p99", bar_history=bars)
    assert actual == [(volume,) * 3, (2**63 - 2,) * 3]


def test_spike_detection_uses_valid_neighbours_and_covers_endpoints(run):
    closes = {"ZEROS": [5, 0, 5, 0, 5], "NEWEST": [5, 5, 500], "BEFORE": [5, 5, 500, 5]}
    bars = [
        bar for ticker, prices in closes.items() for bar in awkward.bars(ticker, prices)
    ]
    assert run("suspect_bars", "ticker ts findings", bar_history=bars) == [
        ("BEFORE", day(2), "spike"),
        ("NEWEST", day(2), "spike"),
        ("ZEROS", day(1), "not_positive,spike"),
        ("ZEROS", day(3), "not_positive,spike"),
    ]


def test_history_gaps_exceed_one_week_and_count_distinct_backfill_bars(run):
    bars = [bar for start in (0, 7, 15) for bar in awkward.bars("A", [1], day(start))]
    feed = [
        make_bar_row(seq, 20, bar_day, 1.0)
        for seq, bar_day in enumerate([3, 7, 8, 8, 14, 15])
    ]
    actual = run(
        "history_gaps",
        "gap_start gap_end gap_days refill_bars",
        bar_history=bars,
        bar_feed=feed,
    )
    assert actual == [(day(7), day(15), 8, 2)]


def test_rsi_zone_streaks_end_at_threshold_crossings(run):
    # After k declines, 14 - k of the last 14 equal moves are gains: RSI 71 at k = 4, 29 at k = 10.
    bars = awkward.bars("A", [*range(20, 35), *range(33, 21, -1)])
    assert run(
        "rsi_zone_spells",
        "start_ts end_ts rsi_zone bars extreme_rsi ongoing",
        bar_history=bars,
    ) == [
        (day(13), day(18), "overbought", 6, 100, False),
        (day(24), day(26), "oversold", 3, approx(100 * 2 / 14), True),
    ]


def test_initial_macd_line_separation_is_not_a_crossover(run):
    bars = awkward.bars("A", [100, 100, 101, 50, 500])
    assert run("macd_crossovers", "ts direction", bar_history=bars) == [
        (day(3), "bearish"),
        (day(4), "bullish"),
    ]


def test_forward_returns_require_rsi_and_five_subsequent_bars(run):
    bars = awkward.bars("A", [*range(1, 14), 20, 25, 26, 27, 28, 30, 20])
    columns = "rsi_zone cases mean_return_pct median_return_pct up_share"
    assert run("rsi_zone_forward_returns", columns, bar_history=bars) == [
        ("overbought", 2, approx(15), approx(15), 0.5)
    ]


def test_breadth_counts_moves_from_each_tickers_second_bar(run):
    closes = {"A.X": [1, 2], "B.X": [2, 1], "C.X": [3, 3], "D": [1]}
    bars = [
        bar for ticker, prices in closes.items() for bar in awkward.bars(ticker, prices)
    ]
    columns = "exchange_code bar_date tickers risers fallers unchanged"
    assert run("market_breadth", columns, bar_history=bars) == [
        ("", date(2024, 1, 1), 1, 0, 0, 0),
        ("X", date(2024, 1, 1), 3, 0, 0, 0),
        ("X", date(2024, 1, 2), 3, 1, 1, 1),
    ]


def test_quote_is_compared_with_bands_from_an_earlier_day(run):
    bars = awkward.bars("A", [10] * 20 + [30])
    quotes = [
        quote(seq, day(19 + seq // 2, 12), [9.0, 10.0][seq % 2]) for seq in range(6)
    ]
    actual = run(
        "quote_band_breaches",
        "seq bar_ts lower_band side",
        bar_history=bars,
        quote_ticks=quotes,
    )
    assert actual == [(2, day(19), 10, "below")]


def test_latest_fetch_per_day_joins_to_next_session_return(run):
    news = [
        make_news_row(1, day(0, 9), "slump"),
        make_news_row(2, day(0, 17), "rally"),
        make_news_row(3, day(1, 9), "weak"),
    ]
    tables = {
        "news_feed": [*news, make_news_row(4, day(2), "rally")],
        "bar_history": awkward.bars("A", [10, 12, 9]),
    }
    assert run(
        "sentiment_next_returns", "sentiment cases mean_score mean_return_pct", **tables
    ) == [
        ("Negative", 1, -0.37, -25),
        ("Positive", 1, 0.71, 20),
    ]


def test_signal_is_traded_at_next_close(run):
    # 90 breaches the lower band, so buy at 100; 200 breaches the upper band, so sell at 150.
    bars = awkward.bars("A", [100] * 19 + [90, 100, 200, 150, 110])
    columns = "strategy trades return_pct max_drawdown_pct hold_return_pct"
    assert run("signal_backtest", columns, bar_history=bars)[0] == approx(
        ("bands", 1, 50, 25, 10)
    )


def test_returns_are_correlated_on_common_dates(run):
    closes = {
        "A": [1, 2] * 12,
        "B": [6, 3] * 11,
        "FLAT": [4] * 21,
        "SHORT": [1, 2] * 10,
    }
    watchlists = ["b,a,a", "a,b,short", "flat,a"]
    actual = run(
        "watched_pair_correlations",
        "ticker_a ticker_b shared_lists common_days correlation",
        bar_history=[
            bar
            for ticker, prices in closes.items()
            for bar in awkward.bars(ticker, prices)
        ],
        watchlists=[
            (n, raw_tickers, False, False, None)
            for n, raw_tickers in enumerate(watchlists)
        ],
    )
    assert actual == [("A", "B", 2, 21, approx(-1)), ("A", "FLAT", 1, 20, None)]


def test_load_audit_assigns_each_received_row_to_one_category(run):
    first_run = [
        make_bar_row(1, 5, 0, 2.0),
        make_bar_row(2, 5, 1, 3.0),
        *[make_bar_row(3, 5, 1, 4.0)] * 2,
    ]
    feed = [*first_run, make_bar_row(4, 5, 2, None), make_bar_row(5, 6, 1, 4.0)]
    columns = "run_ts received repeated invalid superseded already_stored inserted conflicting"
    assert run(
        "load_audit", columns, bar_feed=feed, bar_history=awkward.bars("A", [1])
    ) == [
        (day(5), 5, 1, 1, 1, 1, 1, 1),
        (day(6), 1, 0, 0, 0, 1, 0, 0),
    ]


def test_alert_joins_latest_news_as_of_its_timestamp(run):
    quotes = [
        quote(seq, day(0, seq), price) for seq, price in enumerate([100.0, 150.0, 75.0])
    ]
    news = [
        make_news_row(1, day(0, 2), "rally"),
        make_news_row(2, day(0, 2), "slump"),
        make_news_row(3, day(0, 3), "calm"),
    ]
    columns = "seq move_pct fetch_id sentiment lead_title"
    assert run("alert_news_context", columns, quote_ticks=quotes, news_feed=news) == [
        (1, 50, None, "Neutral", None),
        (2, -50, 2, "Negative", "slump"),
    ]
