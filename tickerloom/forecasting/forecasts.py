"""Price forecasts, prediction intervals and backtests.

Horizons are calendar days after a ticker's latest bar, including weekends. Fit failures are never
silently dropped: ``forecast_targets`` records them, and queries without a failure column raise.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.forecasting.models import (
    ADDITIVE,
    LINEAR,
    AdditiveModel,
    LinearModel,
    Model,
)
from tickerloom.forecasting.trend_fit import require_fitted
from tickerloom.functions.text import exchange_code
from tickerloom.functions.times import SECONDS_PER_DAY, epoch_seconds, add_days
from tickerloom.operators.indicators import with_changes
from tickerloom.operators.series import Series, apply_per_series
from tickerloom.operators.skew import HotKeys, skew_join
from tickerloom.schemas import CLOSE_COLUMNS


def training_series(bars: DataFrame) -> DataFrame:
    """Return the price history with the timestamp as ``ds`` and the close as ``y``."""
    return bars.selectExpr("ticker", "ts AS ds", "close_price AS y")


def forecast_calendar(
    bars: DataFrame, horizon: int = 30, min_bars: int = 30
) -> DataFrame:
    """Return historical and future timestamps for tickers with at least ``min_bars`` bars."""
    series_ends_df = _eligible_series_ends(bars, min_bars)
    history_df = skew_join(training_series(bars), series_ends_df.select("ticker"))
    return _append_future_dates(history_df, series_ends_df, horizon)


def linear_forecast(
    bars: DataFrame, horizon: int = 30, model: LinearModel = LINEAR
) -> DataFrame:
    """Evaluate each ticker's linear trend at its historical and future timestamps."""
    return _calendar_with_fits(bars, model, horizon).select(
        "ticker",
        "ds",
        (F.col("days_ahead") > 0).alias("is_future"),
        model.predict("model", "seconds").alias("yhat"),
        (F.col("model.slope") * SECONDS_PER_DAY).alias("slope_per_day"),
    )


def additive_forecast(
    bars: DataFrame, horizon: int = 30, model: AdditiveModel = ADDITIVE
) -> DataFrame:
    """Return trend, seasonal components and their sum ``yhat`` over each ticker's calendar."""
    components = model.components("model", "seconds")
    components_df = _calendar_with_fits(bars, model, horizon).withColumns(components)
    return components_df.selectExpr(
        "ticker", "ds", *components, f"{' + '.join(components)} AS yhat"
    )


def forecast_targets(
    bars: DataFrame, model: Model, horizon: int = 30, hot: HotKeys | None = None
) -> DataFrame:
    """Return each ticker's fit and ``forecast_price`` at the end of the horizon (``forecast_ts``).

    If a fit fails, the price is null and ``failure`` holds the reason.
    """
    forecast_price = F.when(F.isnull("failure"), model.predict("model", "seconds"))
    return (
        model.fit(bars, hot)
        .withColumn("forecast_ts", add_days("last_ts", horizon))
        .withColumn("seconds", epoch_seconds("forecast_ts"))
        .withColumn("forecast_price", forecast_price)
    )


def forecast_intervals(
    bars: DataFrame,
    interval_width: float = 0.8,
    horizon: int = 30,
    model: AdditiveModel = ADDITIVE,
) -> DataFrame:
    """Return each ticker's forecast with two prediction intervals.

    ``interval_width`` is the nominal coverage. ``model_lower`` and ``model_upper`` account for
    future trend changepoints and independent noise. Deviations from the trend persist in market
    prices, so this interval is too narrow for them. ``lower_price`` and ``upper_price`` also include
    the forecast error under a random walk from the last close.
    ``forecast_interval_coverage`` measures the empirical coverage of both intervals.
    """
    hot = HotKeys.of(bars)
    targets_df = require_fitted(forecast_targets(bars, model, horizon, hot))
    return _with_interval_margins(
        targets_df.join(_random_walk_stats(bars, hot), "ticker"), model, interval_width
    ).selectExpr(
        "ticker",
        "forecast_ts",
        "forecast_price",
        "forecast_price - margin AS lower_price",
        "forecast_price + margin AS upper_price",
        "forecast_price - model_margin AS model_lower",
        "forecast_price + model_margin AS model_upper",
    )


def forecast_backtest(
    bars: DataFrame, horizon: int = 30, additive_model: AdditiveModel = ADDITIVE
) -> DataFrame:
    """Compute each ticker's holdout mean absolute error for naive, linear and additive models."""
    predictions = {
        "naive": F.col("last_close"),
        "linear": LINEAR.predict("linear", "seconds"),
        "additive": additive_model.predict("model", "seconds"),
    }
    mae_exprs = (
        F.avg(F.abs(F.col("close_price") - prediction)).alias(f"{name}_mae")
        for name, prediction in predictions.items()
    )
    grouped = _build_holdout_set(bars, horizon, additive_model).groupBy(
        "ticker", "cutoff_ts", "train_bars"
    )
    return grouped.agg(F.count("*").alias("test_bars"), *mae_exprs)


def forecast_interval_coverage(
    bars: DataFrame,
    interval_width: float = 0.8,
    horizon: int = 30,
    model: AdditiveModel = ADDITIVE,
) -> DataFrame:
    """Compute the fraction of holdout closes within each interval, by exchange and horizon week."""
    holdout_df = _build_holdout_set(bars, horizon, model)
    predictions_df = holdout_df.withColumn(
        "forecast_price", model.predict("model", "seconds")
    )
    weeks_ahead = (F.col("seconds") - epoch_seconds("cutoff_ts")) / (
        7 * SECONDS_PER_DAY
    )
    return (
        _with_interval_margins(predictions_df, model, interval_width)
        .withColumn("miss", F.expr("abs(close_price - forecast_price)"))
        .groupBy(
            exchange_code().alias("exchange_code"),
            F.ceil(weeks_ahead).cast("int").alias("week"),
        )
        .agg(
            F.expr("count(*) AS closes"),
            F.expr("count_if(miss <= margin) / count(*) AS coverage"),
            F.expr("count_if(miss <= model_margin) / count(*) AS model_coverage"),
        )
    )


def _random_walk_stats(bars: DataFrame, hot: HotKeys) -> DataFrame:
    def compute_stats(df: DataFrame, series: Series) -> DataFrame:
        grouped = series.sliding(df, with_changes, before=1).groupBy("ticker")
        return grouped.agg(
            *(
                expr.alias(name)
                for name, expr in _random_walk_aggregates(F.lit(True)).items()
            )
        )

    return apply_per_series(bars.select(*CLOSE_COLUMNS), ["ts"], compute_stats, hot=hot)


def _random_walk_aggregates(is_train: Column) -> dict[str, Column]:
    """Build aggregate expressions for random walk statistics over the training rows.

    The mean absolute step is more robust to outliers than the mean squared step.
    """
    abs_step = F.when(is_train, F.abs("close_change"))
    last_close = F.max_by("close_price", F.when(is_train, F.col("ts")))
    return {
        "mean_step": F.avg(abs_step),
        "steps": F.count(abs_step),
        "last_close": last_close,
    }


def _with_interval_margins(
    df: DataFrame, model: AdditiveModel, interval_width: float
) -> DataFrame:
    """Add the half-width of each prediction interval around ``forecast_price``."""
    z_score = NormalDist().inv_cdf((1 + interval_width) / 2)
    steps_ahead = F.col("steps") * model.ahead("model", "seconds")
    walk_stddev = F.col("mean_step") * F.sqrt(steps_ahead * F.pi() / 2)
    walk_margin = F.hypot(walk_stddev, F.expr("forecast_price - last_close")) * z_score
    margin_df = df.withColumn(
        "model_margin", model.deviation("model", "seconds") * z_score
    )
    return margin_df.withColumn("margin", F.hypot("model_margin", walk_margin))


def _eligible_series_ends(bars: DataFrame, min_bars: int) -> DataFrame:
    series_ends_df = bars.groupBy("ticker").agg(
        F.count("*").alias("bars"), F.max("ts").alias("last_ts")
    )
    return series_ends_df.filter(F.col("bars") >= min_bars)


def _append_future_dates(
    history_df: DataFrame, series_ends_df: DataFrame, horizon: int
) -> DataFrame:
    offsets_df = series_ends_df.withColumn(
        "days_ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon)))
    )
    future_df = offsets_df.filter("days_ahead > 0").select(
        "ticker", add_days("last_ts", F.col("days_ahead")).alias("ds"), "days_ahead"
    )
    return history_df.withColumn("days_ahead", F.lit(0)).unionByName(
        future_df, allowMissingColumns=True
    )


def _calendar_with_fits(bars: DataFrame, model: Model, horizon: int) -> DataFrame:
    hot = HotKeys.of(bars)
    timestamps_df = training_series(bars).drop("y")
    calendar_df = _append_future_dates(
        timestamps_df, _eligible_series_ends(bars, model.min_bars), horizon
    )
    fits_df = require_fitted(model.fit(bars, hot)).select("ticker", "model")
    return skew_join(calendar_df, fits_df, hot=hot).withColumn(
        "seconds", epoch_seconds("ds")
    )


def _build_holdout_set(
    bars: DataFrame, horizon: int, additive_model: AdditiveModel
) -> DataFrame:
    """Return each ticker's last ``horizon`` days of closes with models trained up to ``cutoff_ts``.

    Each row includes the additive fit (``model``), the linear fit (``linear``) and the random walk
    statistics. All three share a single shuffle of the history.
    """
    is_train = F.col("ts") <= F.col("cutoff_ts")
    linear_aggs = LINEAR.line(F.when(is_train, F.col("close_price")), F.col("seconds"))

    def split_and_fit(df: DataFrame, series: Series) -> DataFrame:
        with_end_ts_df = series.with_totals(df, newest_ts=F.max("ts"))
        time_cols = {
            "cutoff_ts": add_days("newest_ts", -horizon),
            "seconds": epoch_seconds("ts"),
        }
        prepared_df = series.settled(
            series.sliding(
                with_end_ts_df.withColumns(time_cols), with_changes, before=1
            )
        )
        fits_df = require_fitted(
            additive_model.fit_series(prepared_df.filter(is_train), series)
        )
        holdout_df = series.with_totals(
            prepared_df, **linear_aggs, **_random_walk_aggregates(is_train)
        ).filter(~is_train)
        joined_df = series.attach(
            holdout_df, fits_df.selectExpr("ticker", "bars AS train_bars", "model")
        )
        return joined_df.filter("train_bars IS NOT NULL").withColumn(
            "linear", LINEAR.from_line()
        )

    return apply_per_series(
        bars.select(*CLOSE_COLUMNS).filter("ticker IS NOT NULL"), ["ts"], split_and_fit
    )
