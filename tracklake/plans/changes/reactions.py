"""Validate likes, dislikes and favourites of tracks, albums and artists, and derive states and counters from them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.counters import apply_effect, combine_effects, step_effects
from tracklake.operators.keyed import flag_existing_keys, allow_skew_join, stack
from tracklake.operators.ordering import has_skewed_group
from tracklake.plans.changes.ledger import Ledger, Update
from tracklake.session import (
    prepare_lookup,
    broadcast_if_small,
    materialize_with_metrics,
)
from tracklake.sources.layouts import update_rows
from tracklake.sources.store import Store

# The favourite counter column for each target type.
FAVORITE_COUNTERS = {
    "track": "track_favorite",
    "album": "album_favorites",
    "artist": "artist_favorites",
}
ACTIONS = ["like", "dislike", "favorite"]
FLAGS = ["liked", "disliked", "favorite"]

REACTION_ORDER = ["reacted_at", "reaction_id"]
TARGET_KEY = ["target_type", "target_id"]
STATE_KEY = ["user_id", *TARGET_KEY]
STATE_COLUMNS = [*STATE_KEY, *FLAGS, "created_at", "updated_at"]

_COUNTER_BYTES = 64

COUNTER_LEDGER = Ledger("counted_reactions", "reaction_id", TARGET_KEY, ["start_count"])


def targets(store: Store, target_types: Iterable[str] = FAVORITE_COUNTERS) -> DataFrame:
    """Return all reaction targets of the given types, each with its stored counter as ``start_count``."""
    return stack(
        store.read(f"{target_type}s").select(
            F.lit(target_type).alias("target_type"),
            F.col(f"{target_type}_id").alias("target_id"),
            F.coalesce(FAVORITE_COUNTERS[target_type], F.lit(0)).alias("start_count"),
        )
        for target_type in target_types
    )


def _has_payload() -> Column:
    is_known_action = F.coalesce(F.col("reaction_action").isin(ACTIONS), F.lit(False))
    return (
        is_known_action
        & F.col("user_id").isNotNull()
        & F.col("reaction_value").isNotNull()
    )


def _filter_complete(
    log: DataFrame, target_types: Iterable[str] = FAVORITE_COUNTERS
) -> DataFrame:
    return log.filter(F.col("target_type").isin(*target_types) & _has_payload())


def _of_known_users(df: DataFrame, store: Store) -> DataFrame:
    return df.join(store.read("accounts"), "user_id", "left_semi")


def _of_known_parties(
    df: DataFrame, store: Store, target_types: Iterable[str] = FAVORITE_COUNTERS
) -> DataFrame:
    return _of_known_users(
        df.join(targets(store, target_types), TARGET_KEY, "left_semi"), store
    )


def valid_track_reactions(store: Store) -> DataFrame:
    """Return complete reactions from known users to known tracks, including duplicates."""
    return _of_known_parties(
        _filter_complete(store.read("reaction_log"), ["track"]), store, ["track"]
    )


def countable_reactions(log: DataFrame, store: Store) -> DataFrame:
    """Return complete reactions from known users. Unknown targets are dropped later, after aggregating per target."""
    return _of_known_users(_filter_complete(log), store)


def with_outcome(log: DataFrame, store: Store) -> DataFrame:
    """Add ``outcome``: ``accepted`` for a valid reaction, otherwise its first validation error."""
    flagged = flag_existing_keys(log, store.read("accounts"), ["user_id"], "has_user")
    outcome = (
        F.when(~F.col("target_type").isin(*FAVORITE_COUNTERS), "bad_type")
        .when(~_has_payload(), "bad_payload")
        .when(~F.col("has_user"), "unknown_user")
        .when(~F.col("has_target"), "unknown_target")
        .otherwise("accepted")
    )
    return flag_existing_keys(flagged, targets(store), TARGET_KEY, "has_target").select(
        *log.columns, outcome.alias("outcome")
    )


def sets(*actions: str) -> Column:
    """Return whether a reaction is one of the given actions and its value is true."""
    return F.col("reaction_value") & F.col("reaction_action").isin(*actions)


def fold_states(
    valid_reactions: DataFrame, stored_states: DataFrame | None = None
) -> DataFrame:
    """Aggregate valid reactions and any stored states into one state per user and target.

    The latest reaction determines all flags, so duplicates and arrival order do not affect the result, and
    reapplying the same reactions is idempotent.
    """
    states = valid_reactions.select(
        *STATE_KEY,
        sets("like").alias("liked"),
        sets("dislike").alias("disliked"),
        sets("like", "favorite").alias("favorite"),
        F.col("reacted_at").alias("created_at"),
        F.col("reacted_at").alias("updated_at"),
        F.col("reaction_id").alias("last_reaction_id"),
    )
    return _latest_states(stack([states, stored_states]))


def _latest_states(states: DataFrame) -> DataFrame:
    latest = F.max(F.struct("updated_at", "last_reaction_id", *FLAGS))
    merged = states.groupBy(*STATE_KEY).agg(
        F.min("created_at").alias("created_at"), latest.alias("latest")
    )
    return merged.select(*STATE_KEY, "created_at", "latest.*").select(
        *STATE_COLUMNS, "last_reaction_id"
    )


def _valid_states(
    log: DataFrame, store: Store, target_types: Iterable[str] = FAVORITE_COUNTERS
) -> DataFrame:
    """Return states for known users and targets. Both are grouping keys, so they are checked after aggregation."""
    return _of_known_parties(
        fold_states(_filter_complete(log, target_types)), store, target_types
    )


def track_states(store: Store, among: DataFrame | None = None) -> DataFrame:
    """Return each user's state per ``track_id``, optionally limited to the users or user-track pairs in ``among``."""
    log = store.read("reaction_log")
    if among is not None:
        keys = among.withColumnRenamed("track_id", "target_id")
        log = log.join(allow_skew_join(keys, keys.columns), keys.columns, "left_semi")
    return _valid_states(log, store, ["track"]).withColumnRenamed(
        "target_id", "track_id"
    )


def filter_disliked_pairs(store: Store, pairs: DataFrame) -> DataFrame:
    """Return the currently disliked ``user_id`` and ``track_id`` pairs. Only pairs ever disliked are aggregated."""
    dislikes = store.read("reaction_log").filter(
        (F.col("target_type") == "track") & sets("dislike")
    )
    ever_disliked = dislikes.selectExpr("user_id", "target_id AS track_id").distinct()
    candidate_pairs = ever_disliked.join(pairs, ever_disliked.columns, "left_semi")
    keys = prepare_lookup(candidate_pairs).withColumnRenamed("track_id", "target_id")
    candidate_reactions = _filter_complete(store.read("reaction_log"), ["track"]).join(
        keys, keys.columns, "left_semi"
    )
    return (
        fold_states(candidate_reactions)
        .filter("disliked")
        .withColumnRenamed("target_id", "track_id")
    )


def favorite_actions(valid_reactions: DataFrame) -> DataFrame:
    """Return the valid favourite and unfavourite actions, deduplicated."""
    actions = valid_reactions.filter(F.col("reaction_action") == "favorite")
    return actions.select(*TARGET_KEY, *REACTION_ORDER, "reaction_value").distinct()


def apply_counter_effects(effects: DataFrame, start_counts: DataFrame) -> DataFrame:
    """Apply each target's combined effect to its ``start_count`` to compute ``final_count``."""
    final_count = apply_effect("start_count").alias("final_count")
    return effects.join(start_counts, TARGET_KEY).select(
        *TARGET_KEY, "start_count", "actions", final_count
    )


def counter_update(store: Store, valid_reactions: DataFrame) -> Update:
    backlog = COUNTER_LEDGER.backlog(
        store,
        COUNTER_LEDGER.pending(store, favorite_actions(valid_reactions)),
        targets(store),
    )
    has_hot_key = has_skewed_group(backlog.rows, TARGET_KEY, backlog.row_count)
    effects = combine_effects(
        step_effects(backlog.rows, "reaction_value"),
        TARGET_KEY,
        REACTION_ORDER,
        has_hot_key,
    )
    counters = apply_counter_effects(effects, backlog.start)
    counters, metrics = materialize_with_metrics(
        counters, kinds=F.collect_set("target_type")
    )
    counters = broadcast_if_small(counters, metrics["rows"] * _COUNTER_BYTES)
    changes = backlog.record(
        store, counters.withColumn("start_count", F.col("final_count"))
    )
    for target_type in metrics["kinds"]:
        updates = counters.filter(F.col("target_type") == target_type).select(
            "target_id", "final_count"
        )
        updates = updates.toDF(f"{target_type}_id", FAVORITE_COUNTERS[target_type])
        changes[f"{target_type}s"] = update_rows(updates, [f"{target_type}_id"])
    return Update(counters, changes)


def reaction_state(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write each user's current flags per track, album and artist to ``reaction_state`` and return them.

    The latest valid reaction overwrites all three flags: a like sets liked and favorite, a dislike sets disliked,
    a favorite sets only favorite, and unsetting any of them clears all.
    """
    store = Store(spark, data_dir, store_dir)
    states = _valid_states(store.read("reaction_log"), store)
    stored_states = store.find("reaction_state")
    store.commit(
        {
            "reaction_state": (
                states
                if stored_states is None
                else _latest_states(stack([states, stored_states]))
            )
        }
    )
    return store.read("reaction_state").select(*STATE_COLUMNS)


def favorite_counters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply favourite and unfavourite actions in order to the track, album and artist counters, clamping at zero.

    Returns the counters that received new actions. Likes are ignored; repeated actions by the same user all count.
    """
    store = Store(spark, data_dir, store_dir)
    return counter_update(
        store, countable_reactions(store.read("reaction_log"), store)
    ).commit(store)
