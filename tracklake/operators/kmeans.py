"""Low-dimensional k-means with the quality of many restarts at roughly the cost of a single run.

Restarts only help to find good initial centers, and a fine-grained summary of the points is enough for that. The
points are aggregated onto a grid of bounded size, the restarts run in parallel on the weighted grid cells, and the
best result initializes Lloyd's iterations over the full dataset. Only aggregates are collected to the driver. Unlike
MLlib's initialization, this is independent of the input partitioning, so reruns produce the same clusters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.session import get_parallelism, ship_with_tasks

ship_with_tasks(__name__)

MAX_SUMMARY_CELLS = 2048
NUM_RESTARTS = 10
SEED = 42
MAX_ITERATIONS = 300
# Stop iterating once at most this fraction of the points would change cluster.
CONVERGENCE_TOLERANCE = 0.005
# All values are scaled by the same power of two (an exact operation) so that the largest has this exponent. This
# prevents sums of squares from overflowing while keeping the smallest differences as far from underflow as possible.
_MAX_EXPONENT = 470
_EXPONENT_RANGE = 1000
_FRACTION_BITS = 52
_GRID_BATCH_SIZE = 10
_MEAN_DECIMALS = 6


def cluster_points(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    summary_cells: int = MAX_SUMMARY_CELLS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add a ``cluster`` ID column with ``k`` non-empty clusters, or one per distinct point if there are fewer.

    ``points`` is scanned several times, so it should be cheap to read. Raises ``RuntimeError`` if the clustering does
    not converge within ``max_iterations``.
    """
    magnitudes = F.array_remove(F.array(*map(F.abs, features)), 0.0)
    max_abs, min_abs = points.agg(
        F.max(F.array_max(magnitudes)), F.min(F.array_min(magnitudes))
    ).first()
    if max_abs is None:
        return points.withColumn("cluster", F.lit(0).cast("bigint"))
    scale_exp = min(_MAX_EXPONENT - math.frexp(max_abs)[1], _EXPONENT_RANGE)
    scaled_exprs = {f"_{name}": F.col(name) * 2.0**scale_exp for name in features}
    scaled_df = points.withColumns(scaled_exprs)
    scaled_cols = list(scaled_exprs)
    max_exp = math.frexp(max_abs)[1] + scale_exp + 1
    min_exp = math.frexp(min_abs)[1] + scale_exp - _FRACTION_BITS
    width = _choose_grid_width(
        scaled_df,
        scaled_cols,
        max(min_exp, max_exp - _EXPONENT_RANGE),
        max_exp,
        summary_cells,
    )
    centers = _run_lloyd_iterations(
        scaled_df,
        scaled_cols,
        _fit_initial_centers(_summarize_grid(scaled_df, scaled_cols, width), k),
        k,
        max_iterations,
    )
    return _assign_clusters(scaled_df, scaled_cols, centers, "cluster").select(
        *points.columns, "cluster"
    )


def _choose_grid_width(
    points: DataFrame,
    features: Sequence[str],
    min_exp: int,
    max_exp: int,
    max_cells: int,
) -> float:
    """Return the smallest power-of-two width in the exponent range with at most about ``max_cells`` occupied cells."""
    cell_count = F.approx_count_distinct(
        F.xxhash64(*[F.rint(F.col(name) / F.col("_width")) for name in features])
    )
    while min_exp < max_exp:
        stride = math.ceil((max_exp - min_exp) / _GRID_BATCH_SIZE)
        widths = [
            2.0**exponent for exponent in range(max_exp - stride, min_exp - 1, -stride)
        ]
        grid_sizes = (
            points.withColumn("_width", F.explode(F.lit(widths)))
            .groupBy("_width")
            .agg(cell_count.alias("cells"))
        )
        max_exp = min(
            [
                max_exp,
                *(
                    int(math.log2(width))
                    for width, num_cells in grid_sizes.collect()
                    if num_cells <= max_cells
                ),
            ]
        )
        min_exp = max(min_exp, max_exp - stride + 1)
    return 2.0**max_exp


def _summarize_grid(
    points: DataFrame, features: Sequence[str], width: float
) -> DataFrame:
    """Return one ``cell`` array per occupied grid cell: the feature means followed by the point count."""
    coords = [F.col(name) / width for name in features]
    # Round the means because their last digits depend on the summation order.
    means = [
        (F.min(F.rint(coord)) + F.round(F.avg(coord - F.rint(coord)), _MEAN_DECIMALS))
        * width
        for coord in coords
    ]
    cells = points.groupBy(*map(F.rint, coords)).agg(
        F.array(*means, F.count("*").cast("double")).alias("cell")
    )
    return cells.select("cell")


def _fit_initial_centers(summary: DataFrame, k: int) -> np.ndarray:
    def run_restart(table: pa.Table) -> pa.Table:
        cells = np.array(sorted(table["cell"].to_pylist()))
        rng = np.random.default_rng([SEED, table["restart"][0].as_py()])
        cost, centers = _weighted_kmeans(cells[:, :-1], cells[:, -1], k, rng)
        return pa.table({"cost": [cost], "centers": [centers.tolist()]})

    replicated = summary.withColumn(
        "restart", F.explode(F.lit(list(range(NUM_RESTARTS))))
    )
    by_restart = replicated.repartitionById(
        min(NUM_RESTARTS, get_parallelism(summary.sparkSession)), "restart"
    ).groupBy("restart")
    return np.array(
        min(
            by_restart.applyInArrow(
                run_restart, "cost double, centers array<array<double>>"
            ).collect()
        ).centers
    )


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, k: int, rng
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ initialization on the grid cells and return the cost and centers."""

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return sum(
            (cells[:, axis, None] - centers[:, axis]) ** 2
            for axis in range(cells.shape[1])
        )

    centers, sampling_weights = np.empty((0, cells.shape[1])), weights
    while len(centers) < k and sampling_weights.sum() > 0:
        centers = np.vstack(
            [
                centers,
                cells[
                    rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = weights * squared_distances(centers).min(axis=1)
    labels = None
    for _ in range(MAX_ITERATIONS):
        prev_labels, labels = labels, squared_distances(centers).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        cluster_weights = np.bincount(labels, weights)
        weighted_sums = np.column_stack(
            [np.bincount(labels, weights * values) for values in cells.T]
        )
        centers = (
            weighted_sums[cluster_weights > 0]
            / cluster_weights[cluster_weights > 0, None]
        )
    return float(weights @ squared_distances(centers).min(axis=1)), centers


def _run_lloyd_iterations(
    points: DataFrame,
    features: Sequence[str],
    centers: np.ndarray,
    k: int,
    max_iterations: int,
) -> np.ndarray:
    """Run Lloyd's algorithm on all points, seeding any missing cluster with the point farthest from its center."""
    prev_centers = None
    for _ in range(max_iterations):
        prev_assignments = _assign_clusters(
            points,
            features,
            centers if prev_centers is None else prev_centers,
            "_before",
        )
        cluster_stats = (
            _assign_clusters(prev_assignments, features, centers, "_cluster")
            .groupBy("_cluster")
            .agg(
                F.count("*").alias("size"),
                F.count_if(F.col("_before") != F.col("_cluster")).alias("moved"),
                F.array(*map(F.avg, features)).alias("mean"),
                (
                    F.array(*map(F.min, features)) != F.array(*map(F.max, features))
                ).alias("divisible"),
            )
            .collect()
        )
        cluster_stats.sort()
        means = np.array([row["mean"] for row in cluster_stats])
        if len(cluster_stats) < k and any(row["divisible"] for row in cluster_stats):
            farthest_point = F.max(F.struct(F.array_min("_distances"), *features))
            distance, *new_center = (
                _assign_clusters(points, features, means, "_cluster")
                .agg(farthest_point)
                .first()[0]
            )
            if distance == 0:
                return means
            prev_centers = None
            centers = np.vstack([means, new_center])
        elif means.shape == centers.shape and np.allclose(
            means, centers, rtol=1e-12, atol=0
        ):
            return centers
        elif (
            prev_centers is not None
            and sum(
                row["moved"] - CONVERGENCE_TOLERANCE * row["size"]
                for row in cluster_stats
            )
            <= 0
        ):
            return prev_centers
        else:
            prev_centers, centers = centers, means
    raise RuntimeError(f"The clusters did not settle in {max_iterations} iterations.")


def _assign_clusters(
    points: DataFrame, features: Sequence[str], centers: np.ndarray, output_col: str
) -> DataFrame:
    with_distances = points.withColumn(
        "_distances",
        F.array(*[_squared_distance(features, c) for c in centers.tolist()]),
    )
    return with_distances.withColumn(
        output_col, F.array_position("_distances", F.array_min("_distances")) - 1
    )


def _squared_distance(features: Sequence[str], center: Sequence[float]) -> Column:
    diffs = [
        f"(`{name}` - double('{value!r}'))" for name, value in zip(features, center)
    ]
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))
