"""Document quality classifier: kernel ridge regression on document statistics, with probability calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing training to a small linear
system. The normal equations are summed per partition, so all labelled rows are used without collecting them to the
driver. Isotonic regression on out-of-fold ridge scores then maps each score to a probability of good quality.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import RaggedArray, mix64
from tracklake.llm.batches import (
    Batches,
    with_computed_columns,
    lists_to_matrix,
    slices,
    sum_over_partitions,
    sanitized_text,
)
from tracklake.llm.texts import code_points, find_runs, translate, append_newline
from tracklake.session import enable_skew_join_optimization, materialize_with_metrics

_CHAR_CLASSES = ("space", "lower", "upper", "digit", "stop", "pause", "symbol")
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "short_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_line_share",
    "finished_line_share",
)
_NUM_FOLDS = 4
# Ridge scores cluster around 0 and 1. Binning them on this grid keeps calibration memory independent of data size.
_SCORE_GRID = np.linspace(-0.5, 1.5, 1025)
# Clip z-scores so that a single sparse statistic cannot drive a document's kernel similarities to zero.
_MAX_Z_SCORE = 3.0


def _kind(character: str) -> int:
    class_matches = (
        character.isspace(),
        unicodedata.category(character)[0] in "LM" and not character.isupper(),
        character.isupper(),
        character.isnumeric(),
        character in ".!?…。！？",
        character in ",;:'\"()-’，、",
        True,
    )
    return class_matches.index(True)


def _compute_text_statistics(texts: pa.Array) -> list[np.ndarray]:
    chars = code_points(append_newline(texts))
    char_classes = translate(chars.values, _kind, np.uint8)
    words = find_runs(chars, char_classes != _CHAR_CLASSES.index("space"))
    lines = find_runs(chars, (chars.values != ord("\n")) & (chars.values != ord("\r")))
    word_count = words.hashes.sizes
    word_lengths = words.ends - words.starts
    has_previous_word = np.diff(words.hashes.owners, prepend=-1) == 0
    bigrams = RaggedArray(
        words.hashes.values + mix64(np.roll(words.hashes.values, 1)),
        words.hashes.offsets,
    ).keep(has_previous_word)
    class_counts = np.bincount(
        chars.owners * len(_CHAR_CLASSES) + char_classes,
        minlength=len(chars) * len(_CHAR_CLASSES),
    )

    def row_means(rows: RaggedArray, values: np.ndarray) -> np.ndarray:
        return rows.totals(values) / np.maximum(rows.sizes, 1)

    def duplicate_ratio(rows: RaggedArray) -> np.ndarray:
        return (rows.sizes - rows.distinct().sizes) / np.maximum(rows.sizes, 1)

    return [
        np.log1p(word_count),
        np.log1p(row_means(words.hashes, word_lengths)),
        np.log1p(word_count / np.maximum(lines.hashes.sizes, 1)),
        *(class_counts.reshape(-1, len(_CHAR_CLASSES)).T / chars.sizes),
        row_means(words.hashes, word_lengths <= 3),
        duplicate_ratio(words.hashes),
        duplicate_ratio(bigrams),
        duplicate_ratio(lines.hashes),
        row_means(
            lines.hashes, char_classes[lines.ends - 1] == _CHAR_CLASSES.index("stop")
        ),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """Replace the ``text`` column of ``docs`` with the ``STATISTICS`` columns, computed over the full text.

    Returns one row per input row. Null text is treated as empty. Existing columns with the same names are overwritten.
    """
    return with_computed_columns(
        docs,
        sanitized_text(),
        _compute_text_statistics,
        ", ".join(f"{name} double" for name in STATISTICS),
        drop=["text"],
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot product approximates 1 + the Gaussian kernel of the standardised statistics."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (
            np.clip(
                (statistics - self.centre) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE
            )
            @ self.frequencies
        )
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression model with a monotonic calibration curve from ``ridge_scores`` to probabilities (``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    chances: np.ndarray

    def chance(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, self.ridge_scores, self.chances
        )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    num_frequencies: int = 128,
    bandwidth: float = 5.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit on all ``document_statistics`` rows whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``bandwidth`` is the kernel bandwidth in standard deviations. Other label values, null labels and null ids are
    ignored, and multiple labels for one id are averaged. With no labelled rows, the model always predicts 0.5.
    """
    enable_skew_join_optimization(statistics.sparkSession)
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    # Assign duplicate texts to the same fold so that training data does not leak into calibration.
    fold = F.pmod(F.xxhash64(*STATISTICS), F.lit(_NUM_FOLDS)).alias("fold")
    labelled = statistics.select(
        "doc_id", F.array(*STATISTICS).alias("point"), fold
    ).join(targets, "doc_id")
    examples, metrics = materialize_with_metrics(labelled, as_table=True)
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(STATISTICS), num_frequencies)
    )
    num_features = 2 * num_frequencies + 1
    if not metrics["rows"]:
        unscaled_features = FourierFeatures(np.zeros(1), np.ones(1), frequencies)
        return QualityModel(
            unscaled_features, np.zeros(num_features), _SCORE_GRID[:1], np.array([0.5])
        )

    features = FourierFeatures(*_fit_scaler(examples), frequencies)
    fold_equations = _normal_equations(examples, features, num_features)

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + l2_penalty * np.eye(num_features), equations[:, -1]
        )

    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.stack(
        [solve_ridge(total_equations - equations) for equations in fold_equations]
    )
    counts, target_sums = _out_of_fold_histogram(
        examples, features, out_of_fold_weights
    )
    non_empty = counts > 0
    return QualityModel(
        features,
        solve_ridge(total_equations),
        _SCORE_GRID[non_empty],
        isotonic_regression(
            target_sums[non_empty] / counts[non_empty], counts[non_empty]
        ),
    )


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Replace the statistics columns from ``document_statistics`` with a ``score`` between 0 and 1.

    The score depends only on the text, so identical texts get the same score. An existing ``score`` is overwritten.
    """

    def score_batch(vectors: pa.Array) -> list[np.ndarray]:
        return [model.chance(lists_to_matrix(vectors)).round(9)]

    return with_computed_columns(
        statistics, F.array(*STATISTICS), score_batch, "score double", drop=STATISTICS
    )


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to ``values``, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values.tolist(), weights.tolist()):
        size = 1
        while pools and pools[-1][0] > mean:
            prev_mean, prev_weight, prev_size = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight, size = weight + prev_weight, size + prev_size
        pools.append((mean, weight, size))
    return np.repeat([mean for mean, _, _ in pools], [size for _, _, size in pools])


def _fit_scaler(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    statistic_cols = [F.col("point")[i] for i in range(len(STATISTICS))]
    means, stddevs = examples.agg(
        F.array(*map(F.avg, statistic_cols)),
        F.array(*map(F.stddev_pop, statistic_cols)),
    ).first()
    return np.array(means), np.maximum(stddevs, 0.01)


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, num_features: int
) -> np.ndarray:
    """Return the augmented matrix ``[X^T X | X^T y]`` for each fold, where X is the features and y the target."""
    shape = (_NUM_FOLDS, num_features, num_features + 1)

    def aggregate_partition(batches: Batches) -> np.ndarray:
        sums = np.zeros(shape)
        for batch in slices(batches):
            rows = np.column_stack(
                [features(lists_to_matrix(batch["point"])), batch["target"].to_numpy()]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        return sums

    return sum_over_partitions(examples, aggregate_partition, np.zeros(shape))


def _out_of_fold_histogram(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> np.ndarray:
    """Bin out-of-fold scores to the nearest grid point and return each bin's example count and target sum."""

    def aggregate_partition(batches: Batches) -> np.ndarray:
        sums = np.zeros((2, len(_SCORE_GRID)))
        for batch in slices(batches):
            scores = (
                features(lists_to_matrix(batch["point"]))
                * weights[batch["fold"].to_numpy()]
            ).sum(axis=1)
            bin_indices = np.searchsorted(
                (_SCORE_GRID[1:] + _SCORE_GRID[:-1]) / 2, scores
            )
            np.add.at(sums[0], bin_indices, 1)
            np.add.at(sums[1], bin_indices, batch["target"].to_numpy())
        return sums

    return sum_over_partitions(
        examples, aggregate_partition, np.zeros((2, len(_SCORE_GRID)))
    )
