"""Factorisation machines (Rendle, 2010) over sparse features. Rank 0 gives a linear classifier.

Training is distributed using iterative parameter mixing (McDonald, Hall and Mann, 2010): each shard
of examples runs several AdaGrad steps from the current parameters, and the results are averaged.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import (
    flatten_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from tickerloom.llm.words import TokenizedTexts, slice_text_batches
from tickerloom.workspace import checkpointed

NUM_FEATURES = 1 << 16
# Indices below this value are reserved for caller-defined features; the rest are hashed features.
NUM_NAMED_FEATURES = 1 << 10

_SHARD_ROWS = 2500
_BATCH_ROWS = 32


class Features(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def stacked(cls, *parts: "Features") -> "Features":
        """Concatenate the entries of all parts and sort them by row."""
        rows, columns, values = map(np.concatenate, zip(*parts))
        order = np.argsort(rows, kind="stable")
        return cls(rows[order], columns[order], values[order].astype(np.float32))

    @classmethod
    def of_words(cls, words: TokenizedTexts, hashes: np.ndarray) -> "Features":
        """Build a hashed bag of words from square-rooted term frequencies, with unit L2 row norms."""
        entries = parent_indices(words.sizes) * NUM_FEATURES + hash_to_feature_indices(
            hashes
        )
        entries, counts = np.unique(entries, return_counts=True)
        rows, columns = np.divmod(entries, NUM_FEATURES)
        return cls(rows, columns, np.sqrt(counts / words.sizes[rows]))

    @classmethod
    def of_measures(cls, metrics: np.ndarray, num_bins: int) -> "Features":
        """Build a bias feature, plus the value and one-hot bin of each metric, clipped to [0, 1]."""
        metrics = metrics.clip(0, 1)
        offsets = np.broadcast_to(
            1 + np.arange(metrics.shape[1]) * (num_bins + 2), metrics.shape
        )
        bias = np.ones((len(metrics), 1), np.int64)
        columns = np.hstack(
            [bias - 1, offsets, offsets + 1 + np.ceil(metrics * num_bins).astype(int)]
        )
        values = np.hstack([bias, metrics, np.ones_like(metrics)])
        rows = np.arange(len(metrics)).repeat(columns.shape[1])
        return cls(rows, columns.ravel(), values.ravel())


def hash_to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to indices in the hashed feature range."""
    return NUM_NAMED_FEATURES + (
        hashes.view(np.uint64) % (NUM_FEATURES - NUM_NAMED_FEATURES)
    ).view(np.int64)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each of the ``mixes`` rounds runs ``steps`` steps per shard."""

    rank: int
    mixes: int = 4
    steps: int = 200
    learning_rate: float = 0.1
    decay: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class Machine:
    """A factorisation machine: ``parameters[0]`` holds linear weights, the rest latent factors."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        featurise: Callable[[pa.RecordBatch], Features],
        config: TrainingConfig,
    ) -> "Machine":
        """Minimise the log loss over rows with a ``text`` and a ``label`` in [0, 1].

        The result is independent of row order. Empty input gives a model that always predicts 0.5.
        """

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                rows, columns, values = featurise(batch)
                sizes = np.bincount(rows)
                yield (
                    batch.select(["draw", "label"])
                    .append_column(
                        "columns", to_list_array(columns.astype(np.int32), sizes)
                    )
                    .append_column("values", to_list_array(values, sizes))
                )

        hashed = examples.withColumn("draw", F.xxhash64(*examples.columns))
        schema = "draw long, label double, columns array<int>, values array<float>"
        encoded = checkpointed(hashed.mapInArrow(encode, schema))
        num_shards = math.ceil(encoded.count() / _SHARD_ROWS)
        parameters = np.zeros((1 + config.rank, NUM_FEATURES), np.float32)
        if not num_shards:
            return cls(parameters)

        parameters[1:] = np.random.default_rng(config.seed).normal(
            0, 0.01, (config.rank, NUM_FEATURES)
        )
        shards = encoded.withColumn("shard", F.pmod("draw", num_shards).cast("int"))
        shards = shards.repartitionById(num_shards, "shard").groupBy("shard")
        for round_index in range(config.mixes):
            shard_parameters = shards.applyInArrow(
                _make_shard_trainer(parameters, config, round_index),
                "parameters binary",
            )
            results = sorted(row.parameters for row in shard_parameters.collect())
            mean = np.mean(
                [np.frombuffer(result, np.float32) for result in results], axis=0
            )
            parameters = mean.reshape(parameters.shape)
        return cls(parameters)

    def probabilities(self, features: Features) -> np.ndarray:
        """Predict the probability of label 1 for each row. Every row needs at least one feature."""
        return self._forward(features)[0]

    def gradients(self, features: Features, labels: np.ndarray) -> np.ndarray:
        """Compute each entry's contribution to its example's log-loss gradient, per parameter row."""
        probabilities, terms, sums = self._forward(features)
        partials = sums[:, features.rows] - terms
        partials[0] = 1
        return partials * ((probabilities - labels)[features.rows] * features.values)

    def _forward(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, returning probabilities, per-entry terms and per-row sums.

        A factor's pairwise interactions sum to (square of the sum - sum of the squares) / 2.
        """
        starts = sizes_to_offsets(np.bincount(features.rows))[:-1]
        terms = self.parameters.take(features.columns, axis=1) * features.values
        sums = np.add.reduceat(terms, starts, axis=1)
        sum_of_squares = np.add.reduceat(terms[1:] ** 2, starts, axis=1)
        logits = sums[0] + 0.5 * (sums[1:] ** 2 - sum_of_squares).sum(
            axis=0, dtype=np.float64
        )
        return 0.5 + 0.5 * np.tanh(logits / 2), terms, sums


def _make_shard_trainer(
    initial_parameters: np.ndarray, config: TrainingConfig, round_index: int
) -> Callable[[pa.Table], pa.Table]:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        (columns, sizes), (values, _) = flatten_list_array(
            shard["columns"]
        ), flatten_list_array(shard["values"])
        starts = sizes_to_offsets(sizes)
        labels = shard["label"].to_numpy()
        model = Machine(initial_parameters.copy())
        # Start the accumulator above zero so a word seen once gets a smaller update than a predictive one.
        squared_gradients = np.full_like(initial_parameters, 1e-3)
        rng = np.random.default_rng([config.seed, round_index])
        for batch in rng.integers(len(shard), size=(config.steps, _BATCH_ROWS)):
            entries = concat_ranges(starts[batch], sizes[batch])
            features = Features(
                parent_indices(sizes[batch]), columns[entries], values[entries]
            )
            active_columns, inverse = np.unique(features.columns, return_inverse=True)
            entry_gradients = model.gradients(features, labels[batch]) / _BATCH_ROWS
            gradient = np.stack(
                [
                    np.bincount(inverse, contributions)
                    for contributions in entry_gradients
                ]
            )
            gradient += config.decay * model.parameters[:, active_columns]
            squared_gradients[:, active_columns] += gradient**2
            step = (
                config.learning_rate
                * gradient
                / np.sqrt(squared_gradients[:, active_columns])
            )
            model.parameters[:, active_columns] -= step
        return pa.table({"parameters": [model.parameters.tobytes()]})

    return train_shard
