"""NumPy implementation of a hashed maximum-entropy language model with a class-factored softmax.

Every training word has a unique *symbol*, ``rank * NUM_HEADS + head``. The most frequent words each get a dedicated
head, so they need fewer softmax levels. Any other word gets its head from its suffix and is ranked among the words
with that head; rank 0 is the suffix's unknown-word token. Heads are grouped into classes of equal size, so that

    P(word | history) = P(class | history) * P(head | class, history) * P(rank | head, history).

The last factor is a hierarchical softmax over the digits of the rank, with as many levels as the vocabulary needs.
The logits of each softmax are a bias plus one hashed weight row for each feature of the history.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tracklake.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    SortedKeys,
    mix64,
    sizes_to_offsets,
)
from tracklake.llm.texts import spaced_words

CLASS_SIZE = 32
NUM_HEADS = CLASS_SIZE * CLASS_SIZE
NUM_SUFFIX_HEADS = 256
NUM_DEDICATED_HEADS = NUM_HEADS - NUM_SUFFIX_HEADS
# Each feature combines the words at these lags: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))
# Head prediction also uses the heads at these lags, which remain informative after a rare or unknown word.
HEAD_FEATURES = ((1,), (2,), (3,))

_EOS_KEY = 0
_BOS_SYMBOL = 1 << 40
_BATCH_TOKENS = 2048
_ROW_BYTES = 4 * CLASS_SIZE
_LEARNING_RATE = 0.15
_STEADY_UPDATES = 32
_CUMSUM_MATRIX = np.triu(np.ones((CLASS_SIZE, CLASS_SIZE), np.float32))


def token_keys(texts: pa.Array) -> RaggedArray:
    """Return a 64-bit key per word, plus an EOS key per text. The lowest byte hashes the word's last two bytes."""
    words, data = spaced_words(texts)
    suffixes = (
        data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64) << 8
        | data[words.ends - 1]
    )
    keys = words.hashes.values >> 8 << 8 | mix64(suffixes) >> 56
    return RaggedArray(keys, words.hashes.offsets).ending_in(_EOS_KEY)


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded word counts with add-one smoothing, and the softmax biases derived from them.

    A word's position is ``head * span + rank``. Each entry of ``levels`` holds the number of positions per outcome,
    an index of the nodes in which a run starts, and their biases. All other nodes use the last bias row, which is
    uniform.
    """

    span: int
    starts: np.ndarray
    masses: np.ndarray
    levels: list[tuple[int, SortedKeys, np.ndarray]]
    head_sizes: np.ndarray

    @classmethod
    def of_runs(
        cls, heads: np.ndarray, counts: np.ndarray, num_words: np.ndarray
    ) -> Unigrams:
        """Build the model from the number of words per (head, count), adding an unknown-word token per suffix head."""
        order = np.argsort(-counts)
        unknown = np.ones(NUM_SUFFIX_HEADS, np.int64)
        heads = np.append(np.arange(NUM_SUFFIX_HEADS), heads[order])
        num_words = np.append(unknown, num_words[order])
        head_sizes = np.bincount(heads, num_words, NUM_HEADS).astype(np.int64)
        widths = [CLASS_SIZE, 1]
        while widths[1] < head_sizes.max():
            widths.insert(0, widths[0] * CLASS_SIZE)
        # Pad each head to the full span with a zero-mass run.
        lengths = np.append(num_words, widths[1] - head_sizes)
        masses = np.concatenate(
            [unknown, counts[order] + 1, np.zeros(NUM_HEADS, np.int64)]
        )
        order = np.append(heads, np.arange(NUM_HEADS)).argsort(kind="stable")
        masses, lengths = masses[order], lengths[order]
        starts = sizes_to_offsets(lengths)[:-1]
        cumulative_mass = sizes_to_offsets(lengths * masses)
        levels = []
        for width in widths:
            nodes = np.unique(starts // (width * CLASS_SIZE))
            keys = mix64(nodes.view(np.uint64))
            edges = (
                nodes[keys.argsort(), None] * CLASS_SIZE + np.arange(CLASS_SIZE + 1)
            ) * width
            run = np.searchsorted(starts, edges, side="right") - 1
            mass = np.vstack(
                [
                    np.diff(cumulative_mass[run] + (edges - starts[run]) * masses[run]),
                    np.ones(CLASS_SIZE),
                ]
            )
            with np.errstate(divide="ignore"):
                biases = np.log(
                    mass / np.maximum(mass.sum(axis=1, keepdims=True), 1)
                ).astype(np.float32)
            levels.append((width, SortedKeys(np.sort(keys)), biases))
        return cls(widths[1], starts, masses, levels, head_sizes)

    def mass(self, symbols: np.ndarray) -> np.ndarray:
        """Return the add-one smoothed count of each symbol."""
        return self.masses[
            np.searchsorted(self.starts, self.positions(symbols), side="right") - 1
        ]

    def positions(self, symbols: np.ndarray) -> np.ndarray:
        return (symbols & (NUM_HEADS - 1)) * self.span + symbols // NUM_HEADS


@dataclass(frozen=True)
class MaxentModel:
    """Model parameters. ``weights`` stacks a table for heads and one for ranks; ``uses`` counts updates per row."""

    unigrams: Unigrams
    weights: np.ndarray
    uses: np.ndarray

    @classmethod
    def untrained(cls, unigrams: Unigrams, table_bits: int) -> MaxentModel:
        """Create a model with zero weights, equivalent to the add-one unigram model."""
        num_rows = 2 << table_bits
        return cls(unigrams, np.zeros((num_rows, CLASS_SIZE), "f4"), np.zeros(num_rows))

    def working_copy(self) -> MaxentModel:
        """Return a copy with cache-aligned rows. Row lookups dominate runtime, and alignment reduces memory reads."""
        buffer = np.empty(self.weights.nbytes + _ROW_BYTES, np.uint8)
        weights = buffer[-buffer.ctypes.data % _ROW_BYTES :][
            : self.weights.nbytes
        ].view(np.float32)
        weights[:] = self.weights.ravel()
        # An unpickled array has its own dtype instance, which makes ``np.add.at`` many times slower.
        return MaxentModel(
            self.unigrams,
            weights.reshape(-1, CLASS_SIZE),
            self.uses.view(np.float64).copy(),
        )

    def log10_chances(self, symbols: RaggedArray) -> np.ndarray:
        """Return log10 P(word | history) for every token."""
        log_probs = np.zeros(len(symbols.values))
        for factor in self._factors(self._features(symbols), symbols.values):
            probs = np.empty(len(factor.came), np.float32)
            for batch, exp_logits in factor.odds(self.weights):
                target_scores = exp_logits.take(
                    np.arange(0, exp_logits.size, CLASS_SIZE) + factor.came[batch]
                )
                probs[batch] = target_scores / (exp_logits @ _CUMSUM_MATRIX[0])
            log_probs[factor.tokens] += np.log10(probs)
        return log_probs

    def learn(self, symbols: RaggedArray) -> None:
        """Run one epoch of stochastic gradient ascent on the log-likelihood, updating the model in place.

        The softmax gradient is the observed outcome minus the model's expectation. A single sample from the model is
        an unbiased estimate of that expectation, so each update touches two weights instead of the whole row.
        """
        weights = self.weights.ravel()
        rng = np.random.default_rng(len(symbols.values))
        order = rng.permutation(len(symbols.values))
        for factor in self._factors(
            self._features(symbols).take(order, axis=1), symbols.values[order]
        ):
            row_step_sizes = self._steps(factor.rows)
            for batch, exp_logits in factor.odds(self.weights):
                cumulative_mass = _CUMSUM_MATRIX.T @ exp_logits.T
                below_sample = cumulative_mass[:-1] <= cumulative_mass[-1] * rng.random(
                    len(exp_logits), np.float32
                )
                samples = below_sample.view(np.uint8).sum(axis=0, dtype=np.uint8)
                step_sizes = row_step_sizes.take(factor.rows[:, batch]).ravel()
                row_offsets = factor.rows[:, batch] * CLASS_SIZE
                np.add.at(
                    weights, (row_offsets + factor.came[batch]).ravel(), step_sizes
                )
                np.subtract.at(
                    weights,
                    (row_offsets + samples.astype(np.int64)).ravel(),
                    step_sizes,
                )

    def _steps(self, rows: np.ndarray) -> np.ndarray:
        """Increment the update counts for ``rows`` and return the step size of every weight row.

        The step size decays with a row's total updates. It is also capped by the row's updates per batch, so a text
        that repeats one word cannot cause overshooting.
        """
        update_counts = np.bincount(rows.ravel(), minlength=len(self.uses))
        inverse_rates = (
            np.sqrt(1 + (self.uses + (update_counts + 1) / 2) / _STEADY_UPDATES)
            / _LEARNING_RATE
        )
        self.uses[:] += update_counts
        return (
            1
            / np.maximum(
                inverse_rates,
                update_counts * (_BATCH_TOKENS / max(rows.shape[1], _BATCH_TOKENS)),
            )
        ).astype(np.float32)

    @staticmethod
    def _features(symbols: RaggedArray) -> np.ndarray:
        """Hash the history features of each token: word features first, then head features."""
        lagged = [symbols.values.astype(np.uint64)]
        for _ in range(max(map(max, FEATURES + HEAD_FEATURES))):
            lagged.append(np.roll(lagged[-1], 1))
            lagged[-1][symbols.offsets[:-1]] = _BOS_SYMBOL
        features = np.empty(
            (len(FEATURES + HEAD_FEATURES), len(symbols.values)), np.uint32
        )
        for feature_idx, lags in enumerate(FEATURES + HEAD_FEATURES):
            context = mix64(np.array([feature_idx + 1], np.uint64))
            for lag in lags:
                values = (
                    lagged[lag]
                    if feature_idx < len(FEATURES)
                    else lagged[lag] & (_BOS_SYMBOL | NUM_HEADS - 1)
                )
                context = (context + values) * GOLDEN_GAMMA
                context ^= context >> 32
            features[feature_idx] = context
        return features

    def _factors(
        self, features: np.ndarray, symbols: np.ndarray
    ) -> Iterator[_SoftmaxLevel]:
        unigrams = self.unigrams
        table_size = len(self.weights) // 2
        positions = unigrams.positions(symbols)
        head_sizes = unigrams.head_sizes[symbols & (NUM_HEADS - 1)]
        for width, node_index, biases in unigrams.levels:
            tokens = slice(None)
            contexts = features
            first_row = 0
            if width < unigrams.span:
                tokens = np.flatnonzero(head_sizes > width)
                contexts = features[: len(FEATURES)].take(tokens, axis=1)
                first_row = table_size
            outcomes = positions[tokens] // width
            node_keys = mix64((outcomes // CLASS_SIZE).view(np.uint64))
            rows = contexts + node_keys.astype(np.uint32)
            rows &= table_size - 1
            rows += first_row
            yield _SoftmaxLevel(
                tokens,
                rows.astype(np.int64),
                biases,
                node_index.find(node_keys),
                outcomes & (CLASS_SIZE - 1),
            )


@dataclass(frozen=True)
class _SoftmaxLevel:
    """One softmax level: the ``tokens`` it applies to, their weight and bias rows, and their targets (``came``)."""

    tokens: np.ndarray | slice
    rows: np.ndarray
    biases: np.ndarray
    bias_rows: np.ndarray
    came: np.ndarray

    def odds(self, weights: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice and unnormalized outcome probabilities, computed lazily from the latest weights."""
        buffers = np.empty((2, _BATCH_TOKENS, CLASS_SIZE), np.float32)
        for start in range(0, len(self.came), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            logits, row_weights = buffers[:, : len(self.came[batch])]
            self.biases.take(self.bias_rows[batch], axis=0, out=logits, mode="wrap")
            for row in self.rows[:, batch]:
                logits += weights.take(row, axis=0, out=row_weights, mode="clip")
            yield batch, np.exp(logits, out=logits)
