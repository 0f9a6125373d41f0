"""Match each user to the most similar panel listener by age, genres and languages.

This avoids a cross join of users and listeners. A *taste* is a set of genres and languages, usually a small one, and
both sides are exploded into all of their taste subsets. Treating a common subset as a pair's full intersection gives
a lower bound on the score, which is exact for the true intersection. For a given subset, listeners with the same genre
and language counts differ only by age, so only the nearest in age from each such group is a candidate. The
highest-scoring candidate is the exact best match.

When enumerating a taste's subsets would cost more than pairwise scoring, a threshold algorithm is used instead.
Listeners are grouped into grid *cells* by age, genre count and language count, giving each cell a score upper bound.
Cells are searched in descending order of that bound until one cannot reach the user's best score so far.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.functions.lists import list_items, semicolon_list
from tracklake.functions.values import nested_literal
from tracklake.functions.vectors import fingerprint
from tracklake.operators.keyed import allow_skew_join, stack
from tracklake.operators.neighbors.scoring import (
    SharedElements,
    batch_by_cost,
    list_lengths,
)
from tracklake.operators.neighbors.tiles import score_tiles
from tracklake.operators.ordering import first_per_group
from tracklake.plans.ingest.user_loads import listener_rows
from tracklake.session import (
    MAX_TILE_ROWS,
    prepare_lookup,
    run_in_parallel,
    materialize,
    materialize_with_metrics,
    ship_with_tasks,
    create_local_df,
    repartition_across_cores,
)
from tracklake.sources.extract_layout import LISTENERS
from tracklake.sources.extracts import FILE_ORDER, Extracts
from tracklake.sources.store import Store

ship_with_tasks(__name__)

AGE_WEIGHT = 0.4
TASTE_WEIGHTS = {"genres": 0.3, "languages": 0.3}
SCORE_DECIMALS = 9

# Approximate cost of enumerating one subset, in pairs scored in a tile, and the largest taste to enumerate per row.
_PAIRS_PER_SUBSET = 64
_MAX_ENUMERATED_ITEMS = 20
# Ages within this fraction of the panel's age range can tie once scores are rounded.
_AGE_TIE_TOLERANCE = 1.01 * 10**-SCORE_DECIMALS / AGE_WEIGHT

_AGE_BANDS = 6
_AGE_CELLS = 64
# Offsets into each user's ranked cells at which the pruning threshold is re-evaluated.
_CELL_DEPTHS = [0, 2, 16, 1 << 30]
_SIZE_COLUMNS = [f"{part}_size" for part in TASTE_WEIGHTS]
_PROFILE_COLUMNS = ["key", "user_age", "taste_size", "listed", *TASTE_WEIGHTS]


def best_listeners(users: DataFrame, panel: DataFrame) -> DataFrame:
    """Return each ``user_id`` with its best listener's ``score`` and non-profile columns, breaking ties by file order.

    Both inputs need ``user_age``, ``genres`` and ``languages``; ``panel`` also needs the ``FILE_ORDER`` columns.
    """
    (users, user_metrics), (panel, panel_metrics) = run_in_parallel(
        users.sparkSession,
        [partial(_build_profiles, users), partial(_build_profiles, panel)],
    )
    min_age = panel_metrics["youngest"] or 0
    age_range = (panel_metrics["oldest"] or 0) - min_age or 1
    limits = [
        _max_enumerable_size(users.sparkSession, metrics["rows"])
        for metrics in (panel_metrics, user_metrics)
    ]
    users, panel = (
        df.withColumn("listed", F.col("taste_size") <= limit)
        for df, limit in zip((users, panel), limits)
    )

    user_profiles = repartition_across_cores(
        users.select(*_PROFILE_COLUMNS).distinct(), "key"
    )
    matches = _by_subsets(
        user_profiles.filter("listed"), panel.filter("listed"), min_age, age_range
    )
    if any(
        (metrics["largest"] or 0) > limit
        for metrics, limit in zip((user_metrics, panel_metrics), limits)
    ):
        matches = _by_thresholds(user_profiles, panel, matches, min_age, age_range)
    best = first_per_group(matches, ["key"], [F.desc("score"), *FILE_ORDER]).join(
        panel.drop(*_PROFILE_COLUMNS), FILE_ORDER
    )
    return (
        users.select("user_id", "key")
        .join(allow_skew_join(best, ["key"]), "key")
        .drop("key")
    )


def _max_enumerable_size(spark: SparkSession, other_row_count: int) -> int:
    """Return the largest taste size cheaper to enumerate than scoring ``other_row_count`` rows (at least one tile)."""
    return min(
        (
            max(other_row_count, MAX_TILE_ROWS.of(spark)) // _PAIRS_PER_SUBSET
        ).bit_length()
        - 1,
        _MAX_ENUMERATED_ITEMS,
    )


def _build_profiles(df: DataFrame) -> tuple[DataFrame, dict]:
    """Deduplicate and sort tastes, add a profile ``key``, and return the rows with age and taste size metrics."""
    profiles = df.withColumns(
        {feature: F.sort_array(F.array_distinct(feature)) for feature in TASTE_WEIGHTS}
    ).withColumns(
        {
            "key": fingerprint("user_age", F.size("genres"), *TASTE_WEIGHTS),
            "taste_size": F.size("genres") + F.size("languages"),
        }
    )
    age = F.col("user_age")
    return materialize_with_metrics(
        profiles, youngest=F.min(age), oldest=F.max(age), largest=F.max("taste_size")
    )


def _subsets(profiles: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each profile into one row per taste subset, keeping the original set sizes in ``_SIZE_COLUMNS``."""
    subsets = profiles.select(
        *keep_cols,
        *TASTE_WEIGHTS,
        *[F.size(feature).alias(f"{feature}_size") for feature in TASTE_WEIGHTS],
    )
    for feature in TASTE_WEIGHTS:
        bitmasks = F.expr(f"sequence(0, shiftleft(1, size({feature})) - 1)")
        subset = F.filter(feature, lambda _, index: F.getbit("choice", index) == 1)
        subsets = (
            subsets.withColumn("choice", F.explode(bitmasks))
            .withColumn(feature, subset)
            .drop("choice")
        )
    shared_counts = [
        F.size(feature).alias(f"{feature}_shared") for feature in TASTE_WEIGHTS
    ]
    return subsets.select(
        *keep_cols,
        *_SIZE_COLUMNS,
        *shared_counts,
        F.concat(*TASTE_WEIGHTS).alias("subset"),
    )


def _by_subsets(
    user_profiles: DataFrame, panel: DataFrame, min_age: int, age_range: int
) -> DataFrame:
    subset_keys = ["subset", *[f"{feature}_shared" for feature in TASTE_WEIGHTS]]
    group_keys = [*subset_keys, *_SIZE_COLUMNS]
    age = F.col("user_age").cast("double") - min_age

    def to_age_band(age_offset: Column) -> Column:
        return F.floor(
            F.least(F.greatest(age_offset / age_range, F.lit(0.0)), F.lit(1.0))
            * _AGE_BANDS
        )

    # Within a group, a listener is the nearest match between the midpoints to the next younger and next older one.
    # With a very large age range, nearby ages can tie, so skip those neighbours and widen the interval accordingly.
    tie_margin = int(age_range * _AGE_TIE_TOLERANCE)
    deduplicated = first_per_group(
        _subsets(panel, "user_age", *FILE_ORDER), [*group_keys, "user_age"], FILE_ORDER
    )
    younger_window, older_window = (
        Window.partitionBy(*group_keys)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, -tie_margin - 1)
        for order in (F.asc("user_age"), F.desc("user_age"))
    )
    candidates = deduplicated.select(
        *subset_keys,
        *FILE_ORDER,
        *[F.col(name).alias(f"their_{name}") for name in _SIZE_COLUMNS],
        age.alias("their_age"),
        (
            (
                age
                + F.coalesce(F.max(age).over(younger_window), F.lit(-math.inf))
                - tie_margin
            )
            / 2
        ).alias("from_age"),
        (
            (
                age
                + F.coalesce(F.min(age).over(older_window), F.lit(math.inf))
                + tie_margin
            )
            / 2
        ).alias("to_age"),
    ).withColumn(
        "band",
        F.explode(
            F.sequence(to_age_band(F.col("from_age")), to_age_band(F.col("to_age")))
        ),
    )

    score = AGE_WEIGHT * (1 - F.abs(age - F.col("their_age")) / age_range)
    for feature, weight in TASTE_WEIGHTS.items():
        union_size = (
            F.col(f"{feature}_size")
            + F.col(f"their_{feature}_size")
            - F.col(f"{feature}_shared")
        )
        score += weight * (
            F.col(f"{feature}_shared") / F.greatest(union_size, F.lit(1))
        )
    return (
        _subsets(user_profiles, "key", "user_age")
        .withColumn("band", to_age_band(age))
        .join(prepare_lookup(candidates), [*subset_keys, "band"])
        .filter(age.between(F.col("from_age"), F.col("to_age")))
        .select(
            "key",
            (F.rint(score * 10**SCORE_DECIMALS) / 10**SCORE_DECIMALS + 0.0).alias(
                "score"
            ),
            *FILE_ORDER,
        )
    )


def _by_thresholds(
    user_profiles: DataFrame,
    panel: DataFrame,
    matches: DataFrame,
    min_age: int,
    age_range: int,
) -> DataFrame:
    """Extend ``matches`` with the best pairs not covered by subset matching, pruning cells that cannot win or tie."""
    candidates, cells = _cells(panel, min_age, age_range)
    eligible_cells = F.filter(cells, lambda cell: ~(cell["listed"] & F.col("listed")))
    cell_bounds = F.transform(
        eligible_cells, lambda cell: _with_score_upper_bound(cell, age_range)
    )
    threshold = F.coalesce("score", F.lit(-math.inf)) - 10.0**-SCORE_DECIMALS * (
        1 + F.abs(F.zeroifnull("score"))
    )
    for start, end in pairwise(_CELL_DEPTHS):
        matches = materialize(
            first_per_group(matches, ["key"], [F.desc("score"), *FILE_ORDER]),
            as_table=True,
        )
        next_cells = F.slice(
            F.sort_array(cell_bounds, asc=False), start + 1, end - start
        )
        cells_to_search = F.filter(next_cells, lambda cell: cell["bound"] >= threshold)[
            "cell"
        ]
        queries = user_profiles.join(
            matches.select("key", "score"), "key", "left"
        ).withColumn("cells", cells_to_search)
        queries, metrics = materialize_with_metrics(
            queries.filter(F.size("cells") > 0), as_table=True
        )
        if not metrics["rows"]:
            break
        schema = "key string, score double, delivery_id bigint, record_no bigint"
        matches = stack(
            [
                matches,
                score_tiles(
                    queries, candidates, partial(_find_best_in_tile, age_range), schema
                ),
            ]
        )
    return matches


def _cells(panel: DataFrame, min_age: int, age_range: int) -> tuple[DataFrame, Column]:
    """Return the first listener per profile with its ``cell``, and an array of each cell's min/max age and set sizes.

    Set sizes are bucketed by half powers of two to keep the number of cells small.
    """
    age_band = F.floor(
        (F.col("user_age").cast("double") - min_age) / age_range * _AGE_CELLS
    )
    cell_key = F.concat_ws(
        " ",
        "listed",
        age_band,
        *[F.floor(2 * F.log2(F.size(feature) + 1)) for feature in TASTE_WEIGHTS],
    )
    candidates = first_per_group(
        panel.select(*_PROFILE_COLUMNS, *FILE_ORDER), ["key"], FILE_ORDER
    )
    candidates = materialize(candidates.withColumn("kind", cell_key), as_table=True)
    dimensions = {"age": F.col("user_age").cast("double")} | {
        feature: F.size(feature) for feature in TASTE_WEIGHTS
    }
    min_max_aggs = [
        F.array(F.min(value), F.max(value)).alias(name)
        for name, value in dimensions.items()
    ]
    cells = sorted(candidates.groupBy("kind", "listed").agg(*min_max_aggs).collect())
    cell_ids = create_local_df(
        panel.sparkSession,
        enumerate(cell["kind"] for cell in cells),
        "cell int, kind string",
    )
    fields = ", ".join(
        [
            "cell: int, listed: boolean",
            *[f"{name}: array<double>" for name in dimensions],
        ]
    )
    cell_stats = nested_literal(
        [cell.asDict() | {"cell": i} for i, cell in enumerate(cells)],
        f"array<struct<{fields}>>",
    )
    return candidates.join(F.broadcast(cell_ids), "kind"), cell_stats


def _with_score_upper_bound(cell: Column, age_range: int) -> Column:
    """Pair a cell ID with its score upper ``bound``, using its nearest age and set sizes and assuming maximal overlap."""
    age = F.col("user_age").cast("double")
    bound = AGE_WEIGHT * (
        1 - F.greatest(cell["age"][0] - age, age - cell["age"][1], F.lit(0)) / age_range
    )
    for feature, weight in TASTE_WEIGHTS.items():
        bound += (
            weight
            * F.least(F.size(feature), cell[feature][1])
            / F.greatest(F.size(feature), cell[feature][0], F.lit(1))
        )
    return F.struct(bound.alias("bound"), cell["cell"].alias("cell"))


def _find_best_in_tile(
    age_range: int, queries: pa.Table, listeners: pa.Table
) -> pa.Table:
    listeners = listeners.sort_by([(name, "ascending") for name in FILE_ORDER])
    query_ages, listener_ages = (
        table["user_age"].to_numpy().astype(float) for table in (queries, listeners)
    )
    overlap_indexes = {
        feature: SharedElements(
            queries[feature].combine_chunks(), listeners[feature].combine_chunks()
        )
        for feature in TASTE_WEIGHTS
    }
    sizes = {
        feature: (list_lengths(queries[feature]), list_lengths(listeners[feature]))
        for feature in TASTE_WEIGHTS
    }
    best_indices, best_scores = [], []
    for batch in batch_by_cost(sum(index.work for index in overlap_indexes.values())):
        scores = AGE_WEIGHT * (
            1 - np.abs(query_ages[batch, None] - listener_ages) / age_range
        )
        for feature, weight in TASTE_WEIGHTS.items():
            overlap, (query_sizes, listener_sizes) = (
                overlap_indexes[feature].products(batch),
                sizes[feature],
            )
            scores += weight * (
                overlap
                / np.maximum(query_sizes[batch, None] + listener_sizes - overlap, 1)
            )
        scores = np.round(scores, SCORE_DECIMALS) + 0.0
        best_indices.append(scores.argmax(axis=1))
        best_scores.append(scores.max(axis=1))
    listener_keys = listeners.select(FILE_ORDER).take(np.concatenate(best_indices))
    return pa.table(
        [queries["key"], np.concatenate(best_scores), *listener_keys.columns],
        names=["key", "score", *FILE_ORDER],
    )


def nearest_listener_tracks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """For each user with a known age, recommend the tracks of the most similar listener in the listener file.

    The score is a weighted sum: 0.4 for age similarity, normalised by the panel's age range, and 0.3 each for the
    Jaccard similarity of genres and of languages.
    """
    store = Store(spark, data_dir, store_dir)
    users = (
        store.read("accounts")
        .dropna(subset="user_age")
        .select(
            "user_id",
            "user_age",
            semicolon_list("user_favorite_genre").alias("genres"),
            list_items("user_favorite_language").alias("languages"),
        )
    )
    listeners = listener_rows(
        Extracts(store.read("extract_records"), LISTENERS)
    ).dropna(subset=["user_id", "user_age"])
    titles = F.sort_array(F.array_distinct("listened_tracks")).alias(
        "recommended_titles"
    )
    panel = listeners.select(
        *FILE_ORDER,
        F.col("user_id").alias("listener_id"),
        "user_age",
        *TASTE_WEIGHTS,
        titles,
    )
    return best_listeners(users, panel).select(
        "user_id", "listener_id", "score", "recommended_titles"
    )
