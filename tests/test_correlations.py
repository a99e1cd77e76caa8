"""Tests for watchlist pair correlations, using synthetic tickers with random-walk prices."""

import re
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests import awkward
from tests.comparing import QUERIES, assert_same_rows, run_reference_sql
from tickerloom.operators import correlations

QUERY_NAME = "watched_pair_correlations"


def random_walk(rng, num_days):
    return 100 * np.exp(np.cumsum(rng.normal(0, 0.02, num_days)))


def write_inputs(directory, bars, watchlists):
    watchlist_rows = [
        (n, ",".join(tickers), False, False, None)
        for n, tickers in enumerate(watchlists)
    ]
    return awkward.write_tables(
        directory, {"bar_history": bars, "watchlists": watchlist_rows}
    )


def test_returns_are_not_shuffled_with_pairs(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = np.random.default_rng(1)
    tickers = [f"T{n}" for n in range(20)]
    bars = [
        bar for ticker in tickers for bar in awkward.bars(ticker, random_walk(rng, 30))
    ]
    pairs_df = QUERIES[QUERY_NAME](session, write_inputs(tmp_path, bars, [tickers]))
    pairs_df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", capsys.readouterr().out, re.MULTILINE
    )
    shuffled_columns = [
        set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
    ]
    assert [columns for columns in shuffled_columns if "ticker_b" in columns] == [
        set(pairs_df.columns)
    ]
    assert pairs_df.count() == 190


@pytest.mark.parametrize(("block_tickers", "batch_load"), [(4, 1_000), (16, 1 << 22)])
def test_each_pair_is_counted_once_regardless_of_block_and_batch_size(
    spark, tmp_path, monkeypatch, block_tickers, batch_load
):
    monkeypatch.setattr(correlations, "_BLOCK_TICKERS", block_tickers)
    monkeypatch.setattr(correlations, "_BATCH_LOAD", batch_load)
    monkeypatch.setattr(correlations, "_DAYS_PER_STEP", 100)
    rng = np.random.default_rng(2)
    tickers = [f"T{n}" for n in range(30)] + ["É", "😀"]
    bars = []
    for n, ticker in enumerate(tickers):
        closes = random_walk(rng, 90)
        if n % 5 == 0:
            closes[20:] = 7
        ticker_bars = awkward.bars(
            ticker, closes, datetime(2024, 1, 1) + timedelta(days=4 * n)
        )
        bars += ticker_bars[n % 2 :: 2] if n % 3 == 0 else ticker_bars
    all_tickers = [*tickers, "UNKNOWN"]
    watchlists = [all_tickers] * 3 + [
        rng.choice(all_tickers, size) for size in range(1, 30)
    ]
    input_dir = write_inputs(tmp_path, bars, watchlists)
    expected = run_reference_sql(QUERY_NAME, input_dir)
    assert 0 < expected["correlation"].null_count < expected.num_rows
    assert_same_rows(QUERIES[QUERY_NAME](spark, input_dir), expected)
