"""Logistic regression on indicators to predict whether a ticker's next close is higher."""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.indicators import DEFAULT_SETTINGS, IndicatorSettings
from tickerloom.functions.signals import macd_side
from tickerloom.operators.indicators import with_indicators, with_next_close
from tickerloom.operators.series import Series, apply_per_series
from tickerloom.schemas import CLOSE_COLUMNS

FEATURES = ("intercept", "rsi", "band", "macd")

_MAX_ITERATIONS = 100


class _LossEvaluation(NamedTuple):
    """The regularized loss, gradient and Hessian at a given coefficient vector."""

    cases: int
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def direction_cases(
    bars: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the features and ``label`` for every bar that has indicators and a subsequent bar."""

    def add_model_inputs(df: DataFrame, series: Series) -> DataFrame:
        return with_indicators(with_next_close(df, series), series, settings)

    enriched = apply_per_series(bars.select(*CLOSE_COLUMNS), ["ts"], add_model_inputs)
    return enriched.filter(
        "next_close IS NOT NULL AND rsi IS NOT NULL AND close_std > 0"
    ).select(
        F.expr("double(next_close > close_price) AS label"),
        F.expr("1D AS intercept"),
        F.expr("rsi / 100 - 0.5 AS rsi"),
        F.expr("(close_price - middle_band) / (2 * close_std) AS band"),
        F.coalesce(macd_side(), F.lit(0)).cast("double").alias("macd"),
    )


def fit_direction_model(
    train_df: DataFrame, reg_param: float = 0.0005, tolerance: float = 1e-4
) -> DataFrame:
    """Minimize mean log loss plus ``reg_param`` times the squared L2 norm using Newton's method.

    Each iteration is one aggregation that returns sixteen values. Spark's built-in logistic
    regression cannot regularize the intercept and needs many more passes over the training data.
    """
    train_df = train_df.persist()
    try:
        coefficients = np.zeros(len(FEATURES))
        current = _evaluate_loss(train_df, coefficients, reg_param)
        step = np.linalg.solve(current.hessian, current.gradient)
        for _ in range(_MAX_ITERATIONS):
            if np.abs(step).max() < tolerance:
                break
            candidate = _evaluate_loss(train_df, coefficients - step, reg_param)
            if candidate.loss > current.loss:
                step /= 2
            else:
                coefficients, current = coefficients - step, candidate
                step = np.linalg.solve(current.hessian, current.gradient)
        else:
            raise ArithmeticError("The direction model did not converge")
    finally:
        train_df.unpersist()
    fitted = {
        "feature": FEATURES,
        "coefficient": coefficients - step,
        "cases": [current.cases] * len(FEATURES),
    }
    return train_df.sparkSession.createDataFrame(pa.table(fitted))


def _evaluate_loss(
    df: DataFrame, coefficients: np.ndarray, reg_param: float
) -> _LossEvaluation:
    num_features = len(FEATURES)
    logit_sql = " + ".join(
        f"{value:.17e} * {name}" for name, value in zip(FEATURES, coefficients)
    )
    terms = [
        "greatest(log_odds, 0) + log1p(exp(-abs(log_odds))) - label * log_odds",
        *(f"(chance - label) * {name}" for name in FEATURES),
        *(
            f"chance * (1 - chance) * {feature_i} * {feature_j}"
            for feature_i, feature_j in combinations_with_replacement(FEATURES, 2)
        ),
    ]
    count, loss, *means = (
        df.withColumn("log_odds", F.expr(logit_sql))
        .withColumn("chance", F.expr("1 / (1 + exp(-log_odds))"))
        .selectExpr("count(*)", *(f"coalesce(avg({term}), 0)" for term in terms))
        .first()
    )
    hessian_upper = np.zeros((num_features, num_features))
    hessian_upper[np.triu_indices(num_features)] = means[num_features:]
    return _LossEvaluation(
        count,
        loss + reg_param * coefficients @ coefficients,
        np.array(means[:num_features]) + 2 * reg_param * coefficients,
        hessian_upper
        + np.triu(hessian_upper, 1).T
        + 2 * reg_param * np.eye(num_features),
    )
