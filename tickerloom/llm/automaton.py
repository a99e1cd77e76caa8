"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Follows Allauzen, Mohri and Roark (2003). Each observed context is a state, and each observed n-gram
is an arc from its context's state. If a state has no arc for a word, the lookup backs off along the
failure arc to the next shorter context and retries. The root (empty context) accepts any word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

_LANE_TOKENS = 64


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters that reserve probability mass for unseen n-grams.

    Unigrams, including a single out-of-vocabulary token, receive the pseudocount ``added``.
    Higher-order n-grams use ``(count + prior * p) / (context_count + prior)``, where p is the
    next lower-order probability. The prior, ``strength * context_count ** growth``, approximates
    the number of distinct words after a context, which Witten-Bell smoothing would have to count.
    """

    added: float = 0.5
    strength: float = 4.0
    growth: float = 0.75

    def prior(self, context_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(context_counts, 1) ** self.growth


class BackoffAutomaton:
    """A backoff automaton restricted to the states and arcs reachable by a token stream.

    ``ngrams[n][i]`` is the ID of the (n + 1)-gram ending at token i, or -1 if it would cross a
    document boundary. ``counts`` holds the training count for each ID. States are identified by
    their context's ID and words by their unigram ID.
    """

    def __init__(
        self,
        ngrams: Sequence[np.ndarray],
        counts: np.ndarray,
        normalizer: float,
        smoothing: Smoothing,
    ):
        self._order, self._root = len(ngrams), len(counts)
        self._failures = np.full(len(counts) + 1, self._root, np.int32)
        self._targets = np.full(len(counts), self._root, np.int32)
        probabilities = (counts + smoothing.added) / normalizer
        arcs, arc_keys = [], []
        for order, ngram_ids in enumerate(ngrams, 1):
            ends = np.full(len(counts) + 1, -1, np.int32)
            ends[ngram_ids] = np.arange(len(ngram_ids), dtype=np.int32)
            seen_ids = np.flatnonzero((ends[:-1] >= 0) & (counts > 0)).astype(np.int32)
            ends = ends[seen_ids]
            if order > 1:
                context_ids = ngrams[order - 2][ends - 1]
                backoff_ids = ngrams[order - 2][ends]
                prior = smoothing.prior(counts[context_ids])
                smoothed = counts[seen_ids] + prior * probabilities[backoff_ids]
                probabilities[seen_ids] = smoothed / (counts[context_ids] + prior)
                self._failures[seen_ids] = backoff_ids
                arcs.append(seen_ids)
                arc_keys.append(_arc_key(context_ids, ngrams[0][ends]))
            self._targets[seen_ids] = (
                seen_ids if order < self._order else self._failures[seen_ids]
            )
        self._arcs = np.concatenate([np.zeros(0, np.int32), *arcs])
        self._arc_index = pd.Index(np.concatenate([np.zeros(0, np.int64), *arc_keys]))
        self._counts, self._smoothing = counts, smoothing
        self.weights = np.log10(probabilities, out=probabilities)

    def step(
        self, states: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word and return the next states and log10 probabilities."""
        arcs = word_ids.copy()
        weights = np.zeros(len(word_ids))
        pending = np.flatnonzero(states != self._root)
        states = states[pending]
        while len(pending):
            arc_indices = self._arc_index.get_indexer(
                _arc_key(states, word_ids[pending])
            )
            needs_backoff = arc_indices < 0
            arcs[pending[~needs_backoff]] = self._arcs[arc_indices[~needs_backoff]]
            pending = pending[needs_backoff]
            states = states[needs_backoff]
            weights[pending] += self._failure_weights(states)
            states = self._failures[states]
            pending = pending[states != self._root]
            states = states[states != self._root]
        return self._targets[arcs], weights + self.weights[arcs]

    def traverse(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given its preceding context.

        The stream is split into chunks that advance in lockstep. A state depends only on the last
        ``order - 1`` tokens, so warming up on those tokens gives each chunk its exact start state.
        """
        weights = np.empty(len(word_ids))
        chunk_starts = np.arange(0, len(word_ids), _LANE_TOKENS)
        states = np.full(len(chunk_starts), self._root, np.int32)
        for offset in range(1 - self._order, 0):
            states, _ = self.step(
                states, word_ids.take(chunk_starts + offset, mode="clip")
            )
        for offset in range(min(_LANE_TOKENS, len(word_ids))):
            current = word_ids[offset::_LANE_TOKENS]
            states, weights[offset::_LANE_TOKENS] = self.step(
                states[: len(current)], current
            )
        return weights

    def _failure_weights(self, states: np.ndarray) -> np.ndarray:
        counts = self._counts[states]
        return -np.log10(1 + counts / self._smoothing.prior(counts))


def _arc_key(states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | word_ids
