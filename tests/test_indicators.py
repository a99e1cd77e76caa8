"""Test indicators against hand-calculated values and pandas. All prices are synthetic."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests import awkward
from tests.comparing import assert_same_rows
from tickerloom.functions.indicators import IndicatorSettings
from tickerloom.operators import indicators
from tickerloom.operators.ranking import get_latest_bars
from tickerloom.operators.skew import HotKeys
from tickerloom.schemas import BAND_COLUMNS, BAR_HISTORY_SCHEMA, INDICATOR_COLUMNS

PRICE_PATTERNS = {
    "RAMP": list(range(1, 31)),
    "DOWN": list(range(30, 0, -1)),
    "FLAT": [10] * 30,
    "ZIG": [10 + step // 2 + 2 * (step % 2) for step in range(30)],
}


def history(spark, closes_by_ticker):
    rows = [
        bar
        for ticker, closes in closes_by_ticker.items()
        for bar in awkward.bars(ticker, closes)
    ]
    return spark.createDataFrame(rows[::-1], BAR_HISTORY_SCHEMA)


@pytest.fixture(scope="module")
def shapes(spark):
    rows = (
        indicators.compute_indicator_series(history(spark, PRICE_PATTERNS))
        .orderBy("ts")
        .collect()
    )
    return {
        name: [row for row in rows if row.ticker == name] for name in PRICE_PATTERNS
    }


@pytest.fixture(scope="module")
def long_history(spark):
    """Return minute bars for one ticker, with an early extreme close whose weight must decay."""
    return spark.range(120_000).selectExpr(
        "'LONG' AS ticker",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2024-01-01') AS ts",
        "IF(id = 36000, 1e100, 100 + 20 * sin(id / 300) + pmod(hash(id), 100) / 50) AS close_price",
    )


@pytest.mark.parametrize(
    ("name", "rsi", "bands"),
    [
        ("RAMP", [100, 100], [22.332160, 10.5, -1.332160]),
        ("DOWN", [0, 0], [32.332160, 20.5, 8.667840]),
        ("FLAT", [None, None], [10, 10, 10]),
        ("ZIG", [70, 66.666667], [21.740783, 15.5, 9.259217]),
    ],
)
def test_first_values_after_warm_up(shapes, name, rsi, bands):
    rows = shapes[name]
    assert [row.rsi for row in rows[:15]] == approx([None] * 13 + rsi, abs=1e-6)
    assert [row.upper_band for row in rows[:19]] == [None] * 19
    assert [rows[19][band] for band in BAND_COLUMNS] == approx(bands, abs=1e-6)


def test_macd_starts_at_zero(shapes):
    first_rows = shapes["RAMP"][:3]
    assert [row.macd for row in first_rows] == approx([0, 0.079772, 0.221135], abs=1e-6)
    assert [row.macd_signal for row in first_rows] == approx(
        [0, 0.015954, 0.056990], abs=1e-6
    )


def test_snapshot_needs_14_bars_and_bands_need_20(spark):
    bars = history(
        spark, {str(count): list(range(count)) for count in (13, 14, 19, 20)}
    )
    rows = indicators.technical_snapshot(bars).orderBy("bars").collect()
    assert [(row.sufficient, row.rsi, row.middle_band) for row in rows] == [
        (False, None, None),
        (True, 100, None),
        (True, 100, None),
        (True, 100, 9.5),
    ]


def test_snapshot_matches_series_over_lookback_with_custom_settings(spark):
    settings = IndicatorSettings(5, 3, 7, 4, 8, 1.5)
    closes = np.random.default_rng(1).uniform(5, 9, 40).tolist()
    snapshot = indicators.technical_snapshot(
        history(spark, {"A": closes}), 12, settings
    )
    series = indicators.compute_indicator_series(
        history(spark, {"A": closes[-12:]}), settings
    )
    assert_same_rows(
        snapshot.select(*INDICATOR_COLUMNS),
        get_latest_bars(series, 1).select(*INDICATOR_COLUMNS),
    )


def test_split_series_matches_unsplit_pandas_result(long_history):
    assert HotKeys.of(long_history).counts
    actual = (
        indicators.compute_indicator_series(long_history)
        .toArrow()
        .sort_by("ts")
        .to_pandas()
    )
    close = actual.close_price

    def compute_ema(values, span):
        return values.ewm(span=span, adjust=False).mean()

    macd_line = compute_ema(close, 12) - compute_ema(close, 26)
    np.testing.assert_allclose(actual.macd, macd_line, rtol=1e-12, atol=1e-12)
    np.testing.assert_allclose(
        actual.macd_signal, compute_ema(macd_line, 9), rtol=1e-12, atol=1e-12
    )

    windows = np.lib.stride_tricks.sliding_window_view(close, 20)
    np.testing.assert_allclose(
        actual.middle_band[19:], windows.mean(axis=1), rtol=1e-12
    )
    np.testing.assert_allclose(
        actual.close_std[19:], windows.std(axis=1, ddof=1), rtol=1e-10
    )
    deltas = np.diff(windows[:, -15:])
    expected_rsi = 100 * deltas.clip(min=0).sum(axis=1) / np.abs(deltas).sum(axis=1)
    np.testing.assert_allclose(actual.rsi[19:], expected_rsi, rtol=1e-12)


@pytest.mark.parametrize("length", [1, 200])
def test_moving_averages_support_any_window_length(spark, length):
    closes = pd.Series(np.random.default_rng(2).uniform(5, 9, 260))
    averages = indicators.compute_moving_averages(
        history(spark, {"A": closes}), "high_price", length
    )
    actual = averages.toArrow().sort_by("ts").to_pandas()
    np.testing.assert_allclose(actual.moving_mean, closes.rolling(length).mean())
    np.testing.assert_allclose(actual.moving_std, closes.rolling(length).std())
    np.testing.assert_allclose(
        actual.exp_mean, closes.ewm(span=length, adjust=False).mean()
    )


def test_large_lookback_falls_back_to_series_row_numbering(long_history):
    latest_bars = (
        get_latest_bars(long_history, 5_000).toArrow().sort_by([("ts", "descending")])
    )
    assert latest_bars["recency"].to_pylist() == list(range(1, 5_001))
    assert latest_bars["ts"][0].as_py() == long_history.agg({"ts": "max"}).first()[0]


@pytest.mark.parametrize("span", [26, 200, 50_000])
def test_ema_state_propagates_exactly_across_hot_ticker_segments(long_history, span):
    bars = long_history.where("close_price < 1e100")
    actual = indicators.macd_series(
        bars, IndicatorSettings(slow_span=span, signal_span=12)
    )
    closes = bars.orderBy("ts").toPandas().close_price
    fast, slow = (
        closes.ewm(span=ema_span, adjust=False).mean() for ema_span in (12, span)
    )
    signal = (fast - slow).ewm(span=12, adjust=False).mean()
    assert HotKeys.of(bars).counts
    actual = actual.orderBy("ts").toPandas()
    np.testing.assert_allclose(actual.ema_slow, slow, rtol=1e-11)
    np.testing.assert_allclose(actual.macd_signal, signal, atol=1e-9)


def test_long_moving_windows_match_pandas(long_history):
    bars = long_history.where("close_price < 1e100")
    actual = (
        indicators.compute_moving_averages(bars, "close_price", 200)
        .orderBy("ts")
        .toPandas()
    )
    closes = bars.orderBy("ts").toPandas().close_price
    np.testing.assert_allclose(actual.moving_mean, closes.rolling(200).mean())
    np.testing.assert_allclose(actual.moving_std, closes.rolling(200).std())
    np.testing.assert_allclose(
        actual.exp_mean, closes.ewm(span=200, adjust=False).mean()
    )
