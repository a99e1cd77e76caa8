"""Fit a piecewise-linear trend with seasonality to each ticker's close prices.

The model follows Taylor and Letham, "Forecasting at Scale" (2018). Time is scaled to [0, 1] over
each ticker's bars, and closes are divided by their maximum absolute value.

Least squares needs only the Gram matrix of the regressors, and Gram matrices are additive. Spark
splits each history into blocks of bounded size and computes one matrix per block, then sums and
solves them per ticker. No task has to hold a full history in memory.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.forecasting.solver import lasso, quadratic_form
from tickerloom.functions.times import SECONDS_PER_DAY, epoch_seconds
from tickerloom.operators.series import Series, apply_per_series
from tickerloom.schemas import CLOSE_COLUMNS

KNOTS = 25
BLOCK_BARS = 2_048

_METADATA_BATCH_SIZE = 64
_TICKERS_PER_SOLVE = 256
_NOISE_UPDATES = 5
_MIN_VARIANCE = 1e-10

GramTotals = Iterator[tuple[dict, np.ndarray]]


@dataclass(frozen=True)
class Seasonality:
    """A Fourier series, fitted only to histories that span at least ``min_days``.

    ``size`` is the standard deviation of the normal prior on its coefficients, in scaled price units.
    """

    name: str
    period_days: float
    order: int
    size: float
    min_days: float = 0

    @property
    def frequencies(self) -> list[float]:
        """The angular frequency of each harmonic, in radians per second."""
        fundamental = 2 * np.pi / (self.period_days * SECONDS_PER_DAY)
        return [fundamental * harmonic for harmonic in range(1, self.order + 1)]


@dataclass(frozen=True)
class TrendSpec:
    """Model components and regularisation settings. Level and base slope are never penalised.

    The fit minimises half the sum of squared errors, plus an L1 penalty (``bend_penalty``) on slope
    changes, plus the seasonal prior terms. With ``per_variance``, residuals are scaled by their
    estimated standard deviation, so noisier series are regularised more strongly.
    """

    bend_penalty: float
    per_variance: bool = False
    seasons: tuple[Seasonality, ...] = ()


def fit_trends(
    closes: DataFrame, series: Series, spec: TrendSpec, min_bars: int
) -> DataFrame:
    """Return series metadata and coefficients for each ticker with at least ``min_bars`` bars.

    ``origin`` and ``span`` normalise epoch seconds and ``scale`` normalises closes; all fitted values
    use these units. If a fit fails, the coefficients are null and ``failure`` holds the reason.
    """

    def sum_block_grams(batches: Iterator[pa.RecordBatch]) -> GramTotals:
        return _sum_gram_matrices(
            batches,
            lambda metadata, points: _compute_gram_matrix(metadata, points, spec),
        )

    blocks_df = _build_blocks(closes.select(*CLOSE_COLUMNS), series, min_bars)
    metadata_ddl = f"outline {blocks_df.schema['outline'].dataType.simpleString()}"
    result_schema = (
        f"{metadata_ddl}, base_level double, base_slope double, slope_changes array<double>, "
        "seasonal array<double>, squared_error double, failure string"
    )
    if series.is_split:
        partial_sums_df = _map_ticker_partitions(
            blocks_df,
            lambda batches: _serialise_grams(sum_block_grams(batches)),
            f"{metadata_ddl}, data array<double>",
        )
        fits_df = _map_ticker_partitions(
            partial_sums_df.repartition(F.col("outline.ticker")),
            lambda batches: _solve_in_batches(
                _sum_gram_matrices(batches, _deserialise_gram), spec
            ),
            result_schema,
        )
    else:
        fits_df = _map_ticker_partitions(
            blocks_df,
            lambda batches: _solve_in_batches(sum_block_grams(batches), spec),
            result_schema,
        )
    return fits_df.select("outline.*", *fits_df.columns[1:])


def require_fitted(fits_df: DataFrame) -> DataFrame:
    """Assert that every fit succeeded and drop ``failure``, for outputs that cannot record it."""
    error_message = F.format_string("%s could not be fitted: %s", "ticker", "failure")
    return fits_df.where(
        F.assert_true(F.isnull("failure"), error_message).isNull()
    ).drop("failure")


def trend_changepoints(
    bars: DataFrame, penalty: float = 0.02, min_bars: int = 30
) -> DataFrame:
    """Return the scaled trend's slope change for each ticker and candidate changepoint."""
    fit = partial(fit_trends, spec=TrendSpec(penalty), min_bars=min_bars)
    fits_df = require_fitted(apply_per_series(bars.select(*CLOSE_COLUMNS), ["ts"], fit))
    total_abs_change = (
        "aggregate(slope_changes, 0D, (total, change) -> total + abs(change))"
    )
    return fits_df.withColumn(
        "objective", F.col("squared_error") / 2 + F.expr(total_abs_change) * penalty
    ).select(
        "ticker",
        F.inline(F.arrays_zip("knots.ts", "slope_changes")).alias(
            "knot_ts", "slope_change"
        ),
        "base_level",
        "base_slope",
        "objective",
    )


def _build_blocks(closes: DataFrame, series: Series, min_bars: int) -> DataFrame:
    """Group points into blocks (``data``), each with its ticker's series metadata (``outline``)."""
    counted_df = series.with_totals(closes, bars=F.count("*"))
    points_df = series.numbered(counted_df, "bar_no").where(F.col("bars") >= min_bars)
    # Knot j is bar 4nj/125 of n, which spaces the knots evenly over the first 80% of the bars.
    knot_no = f"(({5 * KNOTS} * bar_no + 4 * bars - 1) div (4 * bars))"
    knot_bar = f"4 * bars * {knot_no} div {5 * KNOTS}"
    is_knot = f"bar_no > 1 AND {knot_no} <= {KNOTS} AND bar_no = {knot_bar}"
    blocks_df = (
        points_df.withColumn("seconds", epoch_seconds("ts"))
        .groupBy("ticker", "bars", F.expr(f"bar_no div {BLOCK_BARS} AS block"))
        .agg(
            F.max("ts").alias("ts"),
            F.min("seconds").alias("origin"),
            F.min("close_price").alias("low"),
            F.max("close_price").alias("high"),
            F.expr(f"collect_list(IF({is_knot}, struct(ts, seconds), NULL)) AS knots"),
            F.expr("collect_list(struct(seconds, close_price)) AS data"),
        )
    )
    enriched_df = series.with_totals(
        series.settled(blocks_df),
        last_ts=F.max("ts"),
        origin=F.min("origin"),
        low=F.min("low"),
        high=F.max("high"),
        knots=F.collect_list(F.expr("IF(size(knots) > 0, knots, NULL)")),
    )
    metadata = F.struct(
        "ticker",
        "bars",
        "last_ts",
        "origin",
        (epoch_seconds("last_ts") - F.col("origin")).alias("span"),
        F.expr("coalesce(nullif(greatest(abs(low), abs(high)), 0), 1D) AS scale"),
        F.expr("low / 2 + high / 2 AS centre"),
        F.expr("sort_array(flatten(knots)) AS knots"),
    )
    return enriched_df.select(metadata.alias("outline"), "data")


def _map_ticker_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Sort each partition by ticker and stream its Arrow batches through ``func``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(func(batches)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.sortWithinPartitions("outline.ticker").mapInArrow(
        process_partition, schema
    )


def _iter_chunks(items: Iterator) -> Iterator[list]:
    while chunk := list(islice(items, _TICKERS_PER_SOLVE)):
        yield chunk


def _sum_gram_matrices(
    batches: Iterator[pa.RecordBatch], get_gram: Callable[[dict, pa.Array], np.ndarray]
) -> GramTotals:
    """Yield each ticker's metadata and the sum of its rows' Gram matrices.

    Metadata uses far more memory as Python objects than in Arrow, so it is converted in small slices.
    """
    slices = (
        batch.slice(start, _METADATA_BATCH_SIZE)
        for batch in batches
        for start in range(0, batch.num_rows, _METADATA_BATCH_SIZE)
    )
    rows = (
        row
        for batch_slice in slices
        for row in zip(batch_slice["outline"].to_pylist(), batch_slice["data"])
    )
    for _, group in groupby(rows, key=lambda row: row[0]["ticker"]):
        metadata, first_data = next(group)
        first_gram = get_gram(metadata, first_data.values)
        yield metadata, sum(
            (get_gram(metadata, data.values) for _, data in group), first_gram
        )


def _serialise_grams(gram_totals: GramTotals) -> Iterator[dict]:
    return (
        {"outline": metadata, "data": gram.ravel()} for metadata, gram in gram_totals
    )


def _deserialise_gram(_: dict, cells: pa.Array) -> np.ndarray:
    dim = round(len(cells) ** 0.5)
    return cells.to_numpy(zero_copy_only=False).reshape(dim, dim)


def _compute_gram_matrix(
    metadata: dict, points: pa.StructArray, spec: TrendSpec
) -> np.ndarray:
    """Compute a block's Gram matrix over its hinge, close, level, slope and seasonal terms."""
    seconds, closes = (
        field.to_numpy(zero_copy_only=False) for field in points.flatten()
    )
    knots = np.full(KNOTS, np.inf)
    knots[: len(metadata["knots"])] = [knot["seconds"] for knot in metadata["knots"]]
    terms = [
        np.maximum(seconds - knots[:, None], 0) / metadata["span"],
        (closes - metadata["centre"]) / metadata["scale"],
        np.ones_like(seconds),
        (seconds - metadata["origin"]) / metadata["span"],
    ]
    for seasonality in spec.seasons:
        if metadata["span"] >= seasonality.min_days * SECONDS_PER_DAY:
            angles = np.outer(seasonality.frequencies, seconds)
            terms += [np.sin(angles), np.cos(angles)]
        else:
            terms.append(np.zeros((2 * seasonality.order, len(seconds))))
    design_matrix = np.vstack(terms)
    return design_matrix @ design_matrix.T


def _solve_in_batches(gram_totals: GramTotals, spec: TrendSpec) -> Iterator[dict]:
    for batch in _iter_chunks(gram_totals):
        yield from _solve_batch(batch, spec)


def _solve_batch(
    batch: list[tuple[dict, np.ndarray]], spec: TrendSpec
) -> Iterator[dict]:
    """Solve a batch of tickers. On error, retry each individually to isolate the failure."""
    grams = np.stack([gram for _, gram in batch])
    try:
        weights = _solve_coefficients(grams, spec)
    except np.linalg.LinAlgError as error:
        if len(batch) == 1:
            yield {"outline": batch[0][0], "failure": str(error)}
        else:
            yield from (fit for entry in batch for fit in _solve_batch([entry], spec))
        return
    for (metadata, _), ticker_weights, error in zip(
        batch, weights, quadratic_form(grams, weights)
    ):
        level, slope, *seasonal = ticker_weights[KNOTS + 1 :].tolist()
        yield {
            "outline": metadata,
            "base_level": level + metadata["centre"] / metadata["scale"],
            "base_slope": slope,
            "slope_changes": ticker_weights[: len(metadata["knots"])],
            "seasonal": seasonal,
            "squared_error": error,
        }


def _solve_coefficients(grams: np.ndarray, spec: TrendSpec) -> np.ndarray:
    """Solve for the weights, ordered as in ``_compute_gram_matrix``.

    The close has a fixed weight of -1, so the weighted sum of the terms gives the residual. Level,
    slope and seasonal terms are eliminated in closed form, leaving a lasso over the slope changes.
    """
    if not np.isfinite(grams).all():
        raise np.linalg.LinAlgError("The history holds values that are not finite")
    hinge_idx = slice(KNOTS)
    retained_idx = slice(KNOTS + 1)
    eliminated_idx = slice(KNOTS + 1, None)
    prior_precisions = [
        seasonality.size**-2
        for seasonality in spec.seasons
        for _ in range(2 * seasonality.order)
    ]
    bar_counts = grams[:, KNOTS + 1, KNOTS + 1]
    squared_errors = grams[:, KNOTS, KNOTS]
    weights = np.zeros(grams.shape[:2])
    weights[:, KNOTS] = -1
    for _ in range(_NOISE_UPDATES if spec.per_variance else 1):
        variance = np.where(
            spec.per_variance, squared_errors / bar_counts + _MIN_VARIANCE, 1
        )
        ridge = variance[:, None, None] * np.diag([0, 0, *prior_precisions])
        projection = np.linalg.solve(
            grams[:, eliminated_idx, eliminated_idx] + ridge,
            grams[:, eliminated_idx, retained_idx],
        )
        reduced_grams = (
            grams[:, hinge_idx, retained_idx]
            - grams[:, hinge_idx, eliminated_idx] @ projection
        )
        hinge_grams = reduced_grams[..., hinge_idx]
        targets = reduced_grams[..., KNOTS]
        weights[:, hinge_idx] = lasso(
            hinge_grams, targets, spec.bend_penalty * variance, weights[:, hinge_idx]
        )
        weights[:, eliminated_idx] = -np.einsum(
            "bij,bj->bi", projection, weights[:, retained_idx]
        )
        squared_errors = quadratic_form(grams, weights)
    if not np.isfinite(weights).all():
        raise np.linalg.LinAlgError("The slope changes did not settle")
    return weights
