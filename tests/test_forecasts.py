"""Tests for forecasts: synthetic signal recovery, optimality conditions and holdout accuracy."""

import tracemalloc
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pytest import approx

from tests import awkward
from tests.comparing import QUERIES, assert_same_rows
from tickerloom.forecasting import forecasts
from tickerloom.forecasting.models import ADDITIVE, LINEAR
from tickerloom.forecasting.trend_fit import (
    KNOTS,
    _sum_gram_matrices,
    trend_changepoints,
)
from tickerloom.jobs.models import publish_forecasts
from tickerloom.operators.skew import NO_HOT_KEYS, HotKeys
from tickerloom.schemas import BAR_HISTORY_SCHEMA
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import Published


def to_sorted_pandas(df, *sort_columns):
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def days(timestamps):
    return ((timestamps - timestamps.iloc[0]).dt.total_seconds() / 86_400).to_numpy()


@pytest.mark.parametrize("model", [LINEAR, ADDITIVE])
def test_extrapolates_linear_series_with_at_least_30_bars(spark, model):
    closes_by_ticker = {
        "RAMP": range(1, 31),
        "FLAT": [0.1] * 30,
        "ZERO": [0] * 30,
        "SHORT": range(29),
    }
    rows = [
        bar
        for ticker, closes in closes_by_ticker.items()
        for bar in awkward.bars(ticker, closes)
    ]
    targets = forecasts.forecast_targets(
        spark.createDataFrame(rows, BAR_HISTORY_SCHEMA), model
    ).collect()
    prices = {row.ticker: row.forecast_price for row in targets}
    assert prices == {"RAMP": approx(60), "FLAT": 0.1, "ZERO": 0}
    assert {row.forecast_ts for row in targets} == {datetime(2024, 2, 29)}


def test_recovers_synthetic_trend_and_seasonality(spark):
    day = np.arange(1_530)
    true_components = {
        "trend": 100 + 0.05 * day - 0.09 * np.maximum(day - 719, 0),
        "weekly": 2 * np.sin(2 * np.pi * day / 7),
        "yearly": 5 * np.cos(2 * np.pi * day / 365.25),
    }
    closes = sum(true_components.values()) + np.random.default_rng(3).normal(
        0, 0.3, len(day)
    )
    bars_df = spark.createDataFrame(
        awkward.bars("PLANTED", closes[:-30]), BAR_HISTORY_SCHEMA
    )
    actual = to_sorted_pandas(forecasts.additive_forecast(bars_df), "ds")
    for component, expected in true_components.items():
        np.testing.assert_allclose(actual[component], expected, atol=0.35)


def test_additive_fit_is_consistent_and_no_worse_than_linear_fit(spark, data_dir):
    history = to_sorted_pandas(Inputs(spark, data_dir).history, "ticker", "ts").groupby(
        "ticker"
    )
    curves = to_sorted_pandas(
        QUERIES["forecast_additive"](spark, data_dir), "ticker", "ds"
    ).groupby("ticker")
    targets = to_sorted_pandas(QUERIES["price_forecast_run"](spark, data_dir), "ticker")
    assert set(targets.ticker) == {
        ticker for ticker, bars in history if len(bars) >= 30
    }
    rmse_ratios = []
    for target in targets.itertuples():
        bars, curve = history.get_group(target.ticker), curves.get_group(target.ticker)
        x, y = days(bars.ts), bars.close_price.to_numpy()
        scale = np.abs(y).max()
        linear_fit = np.polyval(np.polyfit(x, y, 1), x)
        linear_rmse = np.sqrt(np.mean((y - linear_fit) ** 2))
        assert (target.bars, len(curve)) == (len(y), len(y) + 30)
        assert target.forecast_price == curve.yhat.iloc[-1]
        assert target.fit_rmse == approx(
            np.sqrt(np.mean((y - curve.yhat[: len(y)]) ** 2))
        )
        assert target.fit_rmse <= linear_rmse + 1e-9 * scale
        assert x[-1] >= 730 or not curve.yearly.any()
        curve_tail = curve[len(y) * 4 // 5 :]
        slopes = np.diff(curve_tail.trend) / np.diff(days(curve_tail.ds))
        assert np.ptp(slopes) <= 1e-9 * scale
        rmse_ratios.append(target.fit_rmse / max(linear_rmse, 1e-9))
    assert np.median(rmse_ratios) < (0.95 if len(rmse_ratios) >= 100 else 1)


def test_changepoints_satisfy_lasso_optimality_conditions(spark, data_dir):
    bars_df = Inputs(spark, data_dir).history
    history = to_sorted_pandas(bars_df, "ticker", "ts").groupby("ticker")
    for ticker, knots in to_sorted_pandas(
        trend_changepoints(bars_df), "ticker", "knot_ts"
    ).groupby("ticker"):
        series = history.get_group(ticker)
        x = days(series.ts) / days(series.ts)[-1]
        y = series.close_price.to_numpy() / (series.close_price.abs().max() or 1)
        knot_indices = sorted(
            {4 * len(y) * j // 125 - 1 for j in range(1, 26)} - {-1, 0}
        )
        assert list(knots.knot_ts) == list(series.ts.iloc[knot_indices])

        hinges = np.maximum(x - x[knot_indices, None], 0)
        slope_changes = knots.slope_change.to_numpy()
        residuals = (
            y
            - knots.base_level.iloc[0]
            - knots.base_slope.iloc[0] * x
            - slope_changes @ hinges
        )
        neg_gradient = hinges @ residuals
        assert knots.objective.iloc[0] == approx(
            residuals @ residuals / 2 + 0.02 * np.abs(slope_changes).sum()
        )
        assert [residuals.sum(), residuals @ x] == approx([0, 0], abs=1e-8)
        assert np.abs(neg_gradient).max() <= 0.02 + 1e-7
        assert neg_gradient[slope_changes != 0] == approx(
            0.02 * np.sign(slope_changes[slope_changes != 0]), abs=1e-7
        )


def test_hot_key_splitting_does_not_change_fit(spark):
    bars_df = spark.range(60_000).selectExpr(
        "'HOT' AS ticker",
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2018-01-01') AS ts",
        "50 + 10 * sin(id / 9000) + pmod(hash(id), 100) / 25 AS close_price",
    )
    split_result, unsplit_result = (
        forecasts.forecast_targets(bars_df, ADDITIVE, hot=hot_keys)
        .select("bars", "forecast_price")
        .first()
        for hot_keys in (HotKeys.of(bars_df), NO_HOT_KEYS)
    )
    assert tuple(split_result) == approx(tuple(unsplit_result))


@pytest.mark.parametrize("model", [LINEAR, ADDITIVE])
def test_failed_fit_is_recorded_without_affecting_other_tickers(spark, tmp_path, model):
    rows = awkward.bars("SOUND", range(40)) + awkward.bars(
        "BROKEN", [*range(39), float("nan")]
    )
    table = Published(spark, str(tmp_path))
    published_df = publish_forecasts(
        spark.createDataFrame(rows, BAR_HISTORY_SCHEMA), table, model
    )
    assert [row.ticker for row in published_df.collect()] == ["SOUND"]
    (failed_row,) = (
        spark.read.parquet(table.current()).where("failure IS NOT NULL").collect()
    )
    assert (failed_row.ticker, failed_row.forecast_price) == ("BROKEN", None)


def test_backtest_does_not_leak_held_out_closes(spark):
    closes = [*range(40), *range(1_040, 1_070)]
    bars_df = spark.createDataFrame(awkward.bars("JUMP", closes), BAR_HISTORY_SCHEMA)
    (row,) = forecasts.forecast_backtest(bars_df).collect()
    assert (row.cutoff_ts, row.train_bars, row.test_bars) == (
        datetime(2024, 2, 9),
        40,
        30,
    )
    assert (row.naive_mae, row.linear_mae, row.additive_mae) == approx(
        (1_015.5, 1_000, 1_000)
    )


def test_additive_model_beats_linear_model_on_held_out_days(spark, sample_dir):
    errors = to_sorted_pandas(QUERIES["forecast_backtest"](spark, sample_dir), "ticker")
    assert len(errors) >= 100
    assert (errors.additive_mae / errors.linear_mae).median() < 1


def test_prediction_intervals_are_nested_around_published_forecast(spark, data_dir):
    intervals_df = QUERIES["forecast_intervals"](spark, data_dir)
    ascending_columns = [
        "lower_price",
        "model_lower",
        "forecast_price",
        "model_upper",
        "upper_price",
    ]
    assert (
        np.diff(to_sorted_pandas(intervals_df, "ticker")[ascending_columns]) >= 0
    ).all()
    shared_columns = ("ticker", "forecast_ts", "forecast_price")
    published_df = QUERIES["price_forecast_run"](spark, data_dir)
    assert_same_rows(
        intervals_df.select(*shared_columns), published_df.select(*shared_columns)
    )


def test_model_interval_has_nominal_coverage_on_independent_noise(spark):
    bars_df = spark.range(30_000).select(
        F.expr("string(id % 100) AS ticker"),
        F.expr("timestampadd(DAY, id div 100, TIMESTAMP_NTZ '2024-01-01') AS ts"),
        (100 + F.col("id") / 1_000 + F.randn(4)).alias("close_price"),
    )
    weekly_coverage = to_sorted_pandas(
        forecasts.forecast_interval_coverage(bars_df), "week"
    )
    assert np.average(
        weekly_coverage.model_coverage, weights=weekly_coverage.closes
    ) == approx(0.8, abs=0.05)


def test_widened_interval_has_nominal_coverage_on_market_prices(spark, sample_dir):
    weekly_coverage = to_sorted_pandas(
        QUERIES["forecast_interval_coverage"](spark, sample_dir), "week"
    )
    assert np.average(
        weekly_coverage.coverage, weights=weekly_coverage.closes
    ) == approx(0.8, abs=0.08)


@pytest.mark.parametrize(
    "name",
    [
        "forecast_additive",
        "forecast_intervals",
        "forecast_backtest",
        "forecast_interval_coverage",
        "trend_changepoints",
    ],
)
def test_query_raises_when_fit_does_not_converge(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr("tickerloom.forecasting.solver._MAX_STEPS", 1)
    with pytest.raises(
        SparkRuntimeException, match="could not be fitted: .* did not settle"
    ):
        QUERIES[name](spark, awkward_dir).collect()


def test_fit_peak_memory_does_not_scale_with_tickers_per_batch():
    def measure_peak_bytes(num_tickers):
        knots = [
            {"ts": datetime(2024, 1, 1 + n), "seconds": float(n)} for n in range(KNOTS)
        ]
        series_metadata = [
            {"ticker": f"T{n // 3}", "knots": knots} for n in range(3 * num_tickers)
        ]
        batch = pa.record_batch(
            {"outline": series_metadata, "data": [[1.0]] * len(series_metadata)}
        )
        tracemalloc.start()
        try:
            gram_matrices = _sum_gram_matrices(
                iter([batch]), lambda _, data: data.to_numpy()
            )
            assert sum(gram.item() == 3 for _, gram in gram_matrices) == num_tickers
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(1_000) < 2 * measure_peak_bytes(100)
