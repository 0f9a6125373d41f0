"""A hidden Markov model, fitted to unlabelled sequences by expectation maximisation (Baum-Welch).

In each pass, every task runs the forward-backward algorithm on its partition, vectorised over each batch of sequences,
and Spark sums the expected counts. Only the model, whose size is bounded by the symbol vocabulary, is sent to and from
the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.session import ship_with_tasks

ship_with_tasks(__name__)

# Each row holds any number of complete sequences, concatenated; ``opens`` marks the first token of each.
OBSERVATION_SCHEMA = "symbols array<int>, clues array<tinyint>, opens array<boolean>"


@dataclass(frozen=True)
class HiddenMarkovModel:
    """The transition and emission probabilities of a hidden Markov model.

    ``transitions[previous, state]`` has an extra last row for the initial distribution. ``emissions[symbol, state]``
    sums to 1 per state. Each token also has an auxiliary feature (a clue), whose probability ``clues[clue, state]`` is
    fixed rather than learned.
    """

    transitions: np.ndarray
    emissions: np.ndarray
    clues: np.ndarray

    def expectations(
        self, symbols: np.ndarray, clues: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """E-step: return the expected transition counts stacked above the emission counts, and the log-likelihood."""
        obs_probs = self.emissions[symbols] * self.clues[clues]
        trans_probs = self.transitions[:-1]
        time_steps = _indices_by_time_step(is_start)
        forward = np.empty_like(obs_probs)
        scales = np.empty((len(obs_probs), 1))
        for t, idx in enumerate(time_steps):
            joint = obs_probs[idx] * (
                forward[idx - 1] @ trans_probs if t else self.transitions[-1]
            )
            scales[idx] = joint.sum(axis=1, keepdims=True)
            forward[idx] = joint / scales[idx]
        backward = np.ones_like(obs_probs)
        pair_sums = np.zeros_like(trans_probs)
        for idx in reversed(time_steps[1:]):
            weighted_backward = obs_probs[idx] * backward[idx] / scales[idx]
            backward[idx - 1] = weighted_backward @ trans_probs.T
            pair_sums += forward[idx - 1].T @ weighted_backward
        posteriors = forward * backward
        emission_counts = np.column_stack(
            [
                np.bincount(symbols, posterior, len(self.emissions))
                for posterior in posteriors.T
            ]
        )
        return np.vstack(
            [pair_sums * trans_probs, posteriors[is_start].sum(axis=0), emission_counts]
        ), float(np.log(scales).sum())

    def maximised(self, counts: np.ndarray) -> HiddenMarkovModel:
        """M-step: return the maximum-likelihood model for ``counts``. Distributions with no counts are unchanged."""

        def normalize(
            values: np.ndarray, axis: int, fallback: np.ndarray
        ) -> np.ndarray:
            totals = values.sum(axis=axis, keepdims=True)
            return np.divide(values, totals, out=fallback.copy(), where=totals > 0)

        transition_counts, emission_counts = np.split(counts, [len(self.transitions)])
        return HiddenMarkovModel(
            normalize(transition_counts, 1, self.transitions),
            normalize(emission_counts, 0, self.emissions),
            self.clues,
        )

    def best_states(
        self, symbols: np.ndarray, clues: np.ndarray, is_start: np.ndarray
    ) -> np.ndarray:
        """Return the most likely state path for each sequence (Viterbi). Ties go to the lower state index."""
        with np.errstate(divide="ignore"):
            scores = np.log(self.emissions[symbols] * self.clues[clues])
            log_transitions = np.log(self.transitions)
        scores[is_start] += log_transitions[-1]
        time_steps = _indices_by_time_step(is_start)[1:]
        backpointers = np.zeros(scores.shape, np.int64)
        for idx in time_steps:
            path_scores = scores[idx - 1, :, None] + log_transitions[:-1]
            backpointers[idx] = path_scores.argmax(axis=1)
            scores[idx] += path_scores.max(axis=1)
        states = scores.argmax(axis=1)
        for idx in reversed(time_steps):
            states[idx - 1] = backpointers[idx, states[idx]]
        return states


def _indices_by_time_step(is_start: np.ndarray) -> list[np.ndarray]:
    """Group token indices by time step: the first token of every sequence, then the second, and so on."""
    positions = (
        np.arange(len(is_start)) - np.flatnonzero(is_start)[is_start.cumsum() - 1]
    )
    order = positions.argsort(kind="stable")
    return [
        order[start:end]
        for start, end in pairwise([0, *np.bincount(positions).cumsum()])
    ]


def fit_hmm(
    observations: DataFrame, model: HiddenMarkovModel, passes: int, tolerance: float
) -> tuple[HiddenMarkovModel, list[float]]:
    """Fit ``model`` to a materialised DataFrame with ``OBSERVATION_SCHEMA``, running at most ``passes`` passes.

    Returns the fitted model and the log-likelihood before each pass, which never decreases. Stops early once the
    relative improvement is at most ``tolerance``.
    """
    log_likelihoods = []
    for _ in range(passes):
        counts, log_likelihood = _expected_counts(observations, model)
        model = model.maximised(counts)
        log_likelihoods.append(log_likelihood)
        if (
            len(log_likelihoods) > 1
            and log_likelihood - log_likelihoods[-2] <= -tolerance * log_likelihood
        ):
            break
    return model, log_likelihoods


def _expected_counts(
    observations: DataFrame, model: HiddenMarkovModel
) -> tuple[np.ndarray, float]:
    num_cells = model.transitions.size + model.emissions.size + 1

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_cells)
        for batch in batches:
            sums += np.append(
                *model.expectations(
                    *[np.asarray(column.flatten()) for column in batch.columns]
                )
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "sum": sums[sums != 0]})

    cell_sums = (
        observations.mapInArrow(aggregate_partition, "cell long, sum double")
        .groupBy("cell")
        .agg(F.sum("sum"))
        .toArrow()
    )
    totals = np.zeros(num_cells)
    totals[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return totals[:-1].reshape(-1, model.emissions.shape[1]), float(totals[-1])
