"""Per-row exponential moving averages (EMAs), the only indicator with no Spark window function."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.indicators import ema_alpha
from tickerloom.operators.series import Series, WholeSeries


class ExponentialMean(NamedTuple):
    """Definition of output column ``name`` as the EMA of column ``of``, or of ``of - minus``."""

    name: str
    span: int
    of: str
    minus: str | None = None

    @property
    def before(self) -> str:
        """Name of the temporary column holding the EMA value before a series' first row."""
        return f"_{self.name}_before"


def with_exponential_means(
    df: DataFrame,
    series: Series,
    emas: Sequence[ExponentialMean],
    seeds: Sequence[Column] = (),
) -> DataFrame:
    """Add EMA columns computed over each full series. An EMA may depend on earlier ones.

    Each EMA resumes from its value in ``seeds`` if non-null, or starts at the series' first value.
    Existing EMA values are preserved and seed the following rows, which allows stored indicators
    to be updated incrementally. Sorted partitions are streamed as Arrow batches, so a series does
    not need to fit in memory.
    """
    null_double = F.lit(None).cast("double")
    seed_columns = dict(
        zip((ema.before for ema in emas), seeds or [null_double] * len(emas))
    )
    missing_columns = {
        ema.name: null_double for ema in emas if ema.name not in df.columns
    }
    df = df.withColumns(seed_columns | missing_columns)
    if not series.is_split:
        return _smooth_series(df, series, emas).drop(*seed_columns)
    df, segments = series.in_segments(df)
    seeds_df = F.broadcast(_compute_segment_initial_means(df, segments, emas))
    seeded_df = df.drop(*seed_columns).join(seeds_df, list(segments.keys))
    return _smooth_series(seeded_df, segments, emas).drop(
        *seed_columns, segments.keys[-1]
    )


def _compute_segment_initial_means(
    df: DataFrame, segments: WholeSeries, emas: Sequence[ExponentialMean]
) -> DataFrame:
    """Compute the exact EMA values preceding each segment of a split series.

    Each segment is first smoothed independently. The recurrence is linear, so the correction for
    the true initial state after n rows is given by the n-th power of the transition matrix.
    """
    (key, segment_key), seed_columns = segments.keys, [ema.before for ema in emas]
    state = F.array(*(ema.name for ema in emas))
    sort_key = F.struct(*segments.order)
    flagged_df = df.withColumns(
        {"_resume": F.array(*seed_columns), "_given": F.isnotnull(emas[0].name)}
    )
    unseeded_df = flagged_df.withColumns(
        dict.fromkeys(seed_columns, F.lit(None).cast("double"))
    )
    summaries_df = (
        _smooth_series(unseeded_df, segments, emas)
        .groupBy(key, segment_key)
        .agg(
            F.count("*").alias("rows"),
            F.bool_or("_given").alias("restarts"),
            F.first("_resume").alias("resume"),
            F.min_by(state, sort_key).alias("first"),
            F.max_by(state, sort_key).alias("last"),
        )
    )
    transition_matrix = _build_transition_matrix(emas)

    def propagate_state(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(segment_key)
        states = [np.array(summaries["resume"][0].as_py(), float)]
        for index, summary in enumerate(summaries.to_pylist()):
            end_state = np.array(summary["last"])
            if not (summary["restarts"] or index == 0 and np.isnan(states[0]).any()):
                decay_matrix = np.linalg.matrix_power(
                    transition_matrix, summary["rows"]
                )
                end_state += decay_matrix @ (states[-1] - summary["first"])
            states.append(end_state)
        columns = [summaries[key], summaries[segment_key], *np.array(states[:-1]).T]
        return pa.table(columns, [key, segment_key, *seed_columns])

    return summaries_df.groupBy(key).applyInArrow(
        propagate_state, unseeded_df.select(key, segment_key, *seed_columns).schema
    )


def _build_transition_matrix(emas: Sequence[ExponentialMean]) -> np.ndarray:
    """Build the matrix of weights that each EMA's previous value has in each EMA's next value."""
    coefficients: dict[str, np.ndarray] = {}
    for ema, unit_vector in zip(emas, np.eye(len(emas))):
        alpha = ema_alpha(ema.span)
        input_coefficients = coefficients.get(ema.of, 0) - coefficients.get(
            ema.minus, 0
        )
        coefficients[ema.name] = (1 - alpha) * unit_vector + alpha * input_coefficients
    return np.array([*coefficients.values()])


def _smooth_series(
    df: DataFrame, series: WholeSeries, emas: Sequence[ExponentialMean]
) -> DataFrame:
    keys = series.keys
    sorted_df = series.gathered(df).sortWithinPartitions(*keys, *series.order)
    return sorted_df.mapInArrow(
        lambda batches: _smooth_batches(batches, keys, emas), df.schema
    )


def _smooth_batches(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    emas: Sequence[ExponentialMean],
) -> Iterator[pa.RecordBatch]:
    last_row = []
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.concat_batches([*last_row, batch])
        key_changes = [
            np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
        ]
        is_start = np.append(True, np.any(key_changes, axis=0))
        for ema in emas:
            decay = 1 - ema_alpha(ema.span)
            values = _to_float_array(batch, ema.of) - (
                _to_float_array(batch, ema.minus) if ema.minus else 0
            )
            known = _to_float_array(batch, ema.name)
            seeds = _to_float_array(batch, ema.before)
            known = np.where(
                is_start & np.isnan(known), values + decay * (seeds - values), known
            )
            is_known = ~np.isnan(known)
            smoothed = _scan_recurrence(
                np.where(is_known, known, values), is_start | is_known, decay
            )
            index = batch.schema.get_field_index(ema.name)
            batch = batch.set_column(
                index, batch.schema.field(index), pa.array(smoothed)
            )
        yield batch.slice(len(last_row))
        last_row = [batch.slice(batch.num_rows - 1)]


def _to_float_array(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].to_numpy(zero_copy_only=False).astype(float, copy=False)


def _scan_recurrence(
    values: np.ndarray, is_restart: np.ndarray, decay: float
) -> np.ndarray:
    """Compute the EMA with a prefix scan that doubles its stride each pass and resets at restarts.

    The scan accumulates the EMA's offset from the value, which is exactly 0 for a constant series.
    """
    indices = np.arange(len(values))
    since_restart = indices - np.maximum.accumulate(indices * is_restart)
    offsets = np.where(is_restart, 0, decay * (np.roll(values, 1) - values))
    for bit in range(int(since_restart.max()).bit_length()):
        stride = 1 << bit
        offsets[stride:] += np.where(
            since_restart[stride:] >= stride, decay**stride * offsets[:-stride], 0
        )
    return values + offsets
