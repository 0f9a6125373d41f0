"""Apply all reaction-driven updates in a single job and commit."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.plans.changes.reactions import counter_update, fold_states, with_outcome
from tracklake.plans.changes.track_lists import favorite_list_update, liked_list_update
from tracklake.session import run_in_parallel, materialize
from tracklake.sources.store import Store


def apply_reactions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the reaction log once and apply it to states, counters, liked playlists and favourite lists together.

    Invalid reactions are written to ``rejected_reactions``. The job is idempotent: reactions already processed by it
    or by one of the four standalone jobs are not applied twice. Returns the log's reaction, duplicate and user counts
    per outcome and target type.
    """
    store = Store(spark, data_dir, store_dir)
    log = store.read("reaction_log")
    deduplicated = log.groupBy(*log.columns).agg((F.count("*") - 1).alias("copies"))
    validated = materialize(with_outcome(deduplicated, store), as_table=True)
    is_accepted = F.col("outcome") == "accepted"
    valid_reactions = validated.filter(is_accepted)

    changes = {
        "rejected_reactions": validated.filter(~is_accepted),
        "reaction_state": fold_states(valid_reactions, store.find("reaction_state")),
    }
    update_fns = [counter_update, liked_list_update, favorite_list_update]
    for update in run_in_parallel(
        spark, [partial(update_fn, store, valid_reactions) for update_fn in update_fns]
    ):
        changes |= update.changes
    store.commit(changes)
    return validated.groupBy("outcome", "target_type").agg(
        F.count("*").alias("reactions"),
        F.sum("copies").alias("copies"),
        F.count_distinct("user_id").alias("users"),
    )
