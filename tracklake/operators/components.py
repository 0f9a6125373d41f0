"""Principal component analysis (PCA) and correspondence analysis.

Spark aggregates the rows into a matrix sized by the number of features or classes; NumPy decomposes only that matrix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.session import create_local_df

_MIN_INERTIA = 1e-12
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Components:
    """Principal components of standardised features; row ``i`` of ``loadings`` is component ``i + 1``."""

    rows_used: int
    standardized: dict[str, Column]
    loadings: np.ndarray
    explained_ratios: np.ndarray

    def project(self, df: DataFrame) -> DataFrame:
        """Standardise the features of ``df`` and add a ``component_<n>`` score column for each component."""
        scores = {
            f"component_{n}": sum(
                F.col(name) * weight for name, weight in zip(self.standardized, weights)
            )
            for n, weights in enumerate(self.loadings.tolist(), start=1)
        }
        return df.withColumns(self.standardized).withColumns(scores)


def principal_components(df: DataFrame, features: Sequence[str]) -> Components | None:
    """Return the principal components of ``features`` by descending variance, or None if no feature varies.

    Features must not contain nulls. They are standardised by their population standard deviation, and constant
    features become 0.
    """
    row_count, mins, maxs = df.agg(
        F.count("*"), F.array(*map(F.min, features)), F.array(*map(F.max, features))
    ).first()
    # Scaling by a power of two is lossless and keeps the squares of extreme values within floating-point range.
    scaled = {
        name: F.col(name) / 2.0 ** (math.frexp(max(-min_value, max_value))[1] - 1)
        for name, min_value, max_value in zip(features, mins, maxs)
        if min_value != max_value
    }
    if not scaled:
        return None
    names = list(scaled)
    upper_idx = np.triu_indices(len(names))
    covariance_expr = F.array(
        *[F.covar_pop(names[i], names[j]) for i, j in zip(*upper_idx)]
    )
    means, covariances = (
        df.withColumns(scaled).agg(F.array(*map(F.avg, names)), covariance_expr).first()
    )
    covariance = np.zeros((len(names), len(names)))
    covariance[upper_idx] = covariance.T[upper_idx] = covariances
    stddevs = np.sqrt(np.diag(covariance))

    varying_idx = [features.index(name) for name in names]
    correlation = np.zeros((len(features), len(features)))
    correlation[np.ix_(varying_idx, varying_idx)] = covariance / np.outer(
        stddevs, stddevs
    )
    variances, eigenvectors = np.linalg.eigh(correlation)
    variances = np.maximum(variances[::-1], 0)
    eigenvectors = eigenvectors[:, ::-1]

    standardized = {name: F.lit(0.0) for name in features} | {
        name: (scaled[name] - mean) / stddev
        for name, mean, stddev in zip(names, means, stddevs.tolist())
    }
    return Components(
        row_count,
        standardized,
        (eigenvectors * _signs(eigenvectors)).T + 0.0,
        variances / variances.sum(),
    )


def loadings_table(spark: SparkSession, components: Components | None) -> DataFrame:
    """Return one row per component and feature, or an empty DataFrame if ``components`` is None."""
    schema = "component bigint, feature string, loading double, explained_ratio double, rows_used bigint"
    if components is None:
        return create_local_df(spark, [], schema)
    rows = [
        (
            index + 1,
            feature,
            loading,
            components.explained_ratios[index],
            components.rows_used,
        )
        for index, loadings in enumerate(components.loadings)
        for feature, loading in zip(components.standardized, loadings)
    ]
    return create_local_df(spark, rows, schema)


def correspondence_analysis(
    table: np.ndarray, axes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column principal coordinates of a contingency table with no all-zero rows or columns.

    Each axis is oriented so that the row coordinate of largest magnitude is positive. Axes that are missing or have
    negligible inertia are all zeros.
    """
    proportions = table / table.sum()
    row_mass = proportions.sum(axis=1)
    column_mass = proportions.sum(axis=0)
    expected = np.outer(row_mass, column_mass)
    u, singular_values, vt = np.linalg.svd(
        (proportions - expected) / np.sqrt(expected), full_matrices=False
    )
    num_retained = min(axes, int((singular_values**2 >= _MIN_INERTIA).sum()))
    padding = ((0, 0), (0, axes - num_retained))
    row_coords = np.pad(
        (u * singular_values)[:, :num_retained] / np.sqrt(row_mass)[:, None], padding
    )
    column_coords = np.pad(
        (vt.T * singular_values)[:, :num_retained] / np.sqrt(column_mass)[:, None],
        padding,
    )
    signs = _signs(row_coords)
    return row_coords * signs + 0.0, column_coords * signs + 0.0


def _signs(axes: np.ndarray) -> np.ndarray:
    """Return the sign that makes each column's largest-magnitude entry positive. Ties go to the first entry."""
    magnitudes = np.abs(axes)
    max_idx = np.argmax(
        magnitudes >= magnitudes.max(axis=0) * (1 - _TIE_TOLERANCE), axis=0
    )
    return np.where(axes[max_idx, np.arange(axes.shape[1])] < 0, -1.0, 1.0)
