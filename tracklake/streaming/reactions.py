"""Maintain reaction states and favourite counters from a stream of reactions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.counters import combine_effects, effect_of_steps
from tracklake.operators.keyed import stack, anti_join
from tracklake.plans.changes.ledger import (
    HISTORY_OUTCOMES_TABLE,
    check_not_already_applied,
)
from tracklake.plans.changes.reactions import (
    COUNTER_LEDGER,
    REACTION_ORDER,
    STATE_COLUMNS,
    STATE_KEY,
    TARGET_KEY,
    countable_reactions,
    apply_counter_effects,
    fold_states,
    targets,
    with_outcome,
)
from tracklake.session import materialize
from tracklake.sources.store import Changes, Store
from tracklake.streaming.runner import StreamSource, MergeOnReadTable, run_stream

TARGET_DAY_KEY = [*TARGET_KEY, "day"]

STATES_TABLE = MergeOnReadTable("live_reaction_state", STATE_KEY)
REJECTED_TABLE = MergeOnReadTable("live_rejected_reactions", ["reaction_id"])
SECOND_EFFECTS_TABLE = MergeOnReadTable(
    "live_favorite_seconds", ["second", "day", *TARGET_KEY]
)
DAILY_EFFECTS_TABLE = MergeOnReadTable("live_favorite_days", ["day", *TARGET_KEY])
COUNTERS_TABLE = MergeOnReadTable("live_favorite_counters", TARGET_KEY)


def _state_changes(store: Store, batch_df: DataFrame) -> Changes:
    validated = materialize(with_outcome(batch_df, store))
    is_accepted = F.col("outcome") == "accepted"
    accepted = validated.filter(is_accepted)
    states = fold_states(
        accepted, STATES_TABLE.rows(store, among=accepted.select(*STATE_KEY))
    )
    return STATES_TABLE.upsert(store, states) | REJECTED_TABLE.upsert(
        store, validated.filter(~is_accepted)
    )


def _second_effects(store: Store, log: DataFrame) -> DataFrame:
    """Aggregate favourite actions into one counter effect per target and second.

    The streaming state is the set of actions, so duplicates are ignored and late actions are sorted into event order.
    Grouping by second spreads a hot target across many keys.
    """
    event_time = F.col("reacted_at")
    time_columns = [
        F.to_date(event_time).alias("day"),
        (
            3600 * F.hour(event_time) + 60 * F.minute(event_time) + F.second(event_time)
        ).alias("second"),
    ]
    steps = F.sort_array(F.collect_set(F.struct(*REACTION_ORDER, "reaction_value")))[
        "reaction_value"
    ]
    actions = countable_reactions(
        log.filter(F.col("reaction_action") == "favorite"), store
    )
    effects = actions.groupBy(*TARGET_KEY, *time_columns).agg(
        effect_of_steps(steps).alias("effect")
    )
    return effects.select(*TARGET_DAY_KEY, "second", "effect.*")


def _roll_up_effects(
    store: Store, table: MergeOnReadTable, updated: DataFrame
) -> DataFrame:
    """Combine effects in order of the table's first key, for the groups that have ``updated`` rows."""
    order_column, *group_keys = table.keys
    stored_effects = table.rows(store, among=updated.select(*group_keys))
    # Group sizes are bounded by the seconds in a day or the days in the log, so no skew handling is needed.
    merged_effects = stack(
        [
            updated,
            (
                None
                if stored_effects is None
                else anti_join(stored_effects, updated, table.keys)
            ),
        ]
    )
    return combine_effects(merged_effects, group_keys, [order_column], hot=False)


def _counter_changes(store: Store, updated: DataFrame) -> Changes:
    """Recompute only the days on which a target has new actions, reusing the stored effects for its other days."""
    second_effects = materialize(updated, as_table=True)
    daily_effects = materialize(
        _roll_up_effects(store, SECOND_EFFECTS_TABLE, second_effects), as_table=True
    )
    counters = apply_counter_effects(
        _roll_up_effects(store, DAILY_EFFECTS_TABLE, daily_effects), targets(store)
    )
    return (
        SECOND_EFFECTS_TABLE.upsert(store, second_effects)
        | DAILY_EFFECTS_TABLE.upsert(store, daily_effects)
        | COUNTERS_TABLE.upsert(store, counters)
    )


def stream_reaction_state(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    source: StreamSource = StreamSource(),
) -> DataFrame:
    """Merge each batch of reactions into the stored states, quarantine invalid reactions, and return the states."""
    store = Store(spark, data_dir, store_dir)
    run_stream(
        store, "reaction_state", "reaction_log", source, partial(_state_changes, store)
    )
    return STATES_TABLE.rows(store).select(*STATE_COLUMNS)


def stream_favorite_counters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    source: StreamSource = StreamSource(),
) -> DataFrame:
    """Update the stored favourite counters after each batch, applying actions in event order, and return them.

    Counters are clamped at zero, so a late action can change the effect of every subsequent action.
    """
    store = Store(spark, data_dir, store_dir)
    check_not_already_applied(
        store, "stream_favorite_counters", COUNTER_LEDGER.table, HISTORY_OUTCOMES_TABLE
    )
    callbacks = [partial(func, store) for func in (_counter_changes, _second_effects)]
    run_stream(store, "favorite_counters", "reaction_log", source, *callbacks)
    return COUNTERS_TABLE.rows(store)
