"""Apply each log row exactly once and in log order, including late-arriving rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.keyed import semi_join, stack, anti_join
from tracklake.session import broadcast_if_small, materialize, materialize_with_metrics
from tracklake.sources.layouts import replace_keys, replace_rows
from tracklake.sources.store import Append, Change, Changes, Store

# Ledger table for ``apply_requests``, which replays all request kinds together.
REQUEST_DECISIONS_TABLE = "request_decisions"
# Report table for ``replay_platform_history``, which also applies reactions.
HISTORY_OUTCOMES_TABLE = "history_reaction_outcomes"

_KEY_BYTES = 48


@dataclass(frozen=True)
class Ledger:
    """Tracks the log rows a job has applied to each key, such as a playlist. Committed together with the data changes.

    ``table`` stores the applied rows, ``<table>_starts`` each key's initial state, and ``<table>_ends`` a digest of the
    ``watched`` columns after the job ran. When a key receives new rows, it is reset to its initial state and all its
    rows are replayed in order. If another job has since modified the key, a reset would undo that change, so the
    current state becomes the new initial state instead.
    """

    table: str
    id_column: str
    keys: list[str]
    watched: list[str]

    @property
    def tables(self) -> list[str]:
        return [self.table, f"{self.table}_starts", f"{self.table}_ends"]

    def pending(self, store: Store, log_rows: DataFrame) -> DataFrame:
        check_not_already_applied(
            store, f"The job behind {self.table}", HISTORY_OUTCOMES_TABLE
        )
        return anti_join(log_rows, store.find(self.table), [self.id_column])

    def backlog(
        self, store: Store, pending_rows: DataFrame, current_state: DataFrame
    ) -> Backlog:
        """Build the replay backlog for ``pending_rows``. ``current_state`` may have any number of rows per key."""
        new_rows, metrics = materialize_with_metrics(
            pending_rows.withColumn("run", F.lit(store.version)), as_table=True
        )
        applied_rows, start_states, end_digests = map(store.find, self.tables)
        if end_digests is None:
            return Backlog(self, new_rows, new_rows, metrics["rows"], current_state)
        previous_digests = semi_join(
            end_digests, new_rows, self.keys
        ).withColumnRenamed("digest", "left_as")
        unchanged_keys = self.with_digests(previous_digests, current_state).filter(
            F.col("digest").eqNullSafe(F.col("left_as"))
        )
        reset_keys = materialize(unchanged_keys.select(*self.keys, "since"))
        previous_rows = (
            applied_rows.join(reset_keys, self.keys)
            .filter(F.col("run") >= F.col("since"))
            .drop("since")
        )
        replay_rows, metrics = materialize_with_metrics(
            stack([new_rows, previous_rows])
        )
        initial_state = stack(
            [
                anti_join(current_state, reset_keys, self.keys),
                semi_join(start_states, reset_keys, self.keys),
            ]
        )
        return Backlog(
            self, new_rows, replay_rows, metrics["rows"], materialize(initial_state)
        )

    def with_digests(self, keys_df: DataFrame, state: DataFrame) -> DataFrame:
        row_hash = F.xxhash64(F.to_json(F.struct(*self.watched)))
        digests = (
            semi_join(state, keys_df, self.keys)
            .groupBy(*self.keys)
            .agg(F.bit_xor(row_hash).alias("digest"))
        )
        return keys_df.join(digests, self.keys, "left")


@dataclass(frozen=True)
class Backlog:
    """The log ``rows`` to replay, including the ``new`` ones, and the initial state of all keys (``start``)."""

    ledger: Ledger
    new: DataFrame
    rows: DataFrame
    row_count: int
    start: DataFrame

    @property
    def touched(self) -> DataFrame:
        """The distinct keys in ``rows`` with their earliest run (``since``), for use as the right side of a join."""
        keys_df = (
            self.rows.groupBy(*self.ledger.keys)
            .agg(F.min("run").alias("since"))
            .dropna()
        )
        return broadcast_if_small(keys_df, self.row_count * _KEY_BYTES)

    def record(self, store: Store, final_state: DataFrame) -> Changes:
        """Build the ledger table changes from the affected keys' ``final_state``. Other partitions are unchanged."""
        ledger, affected_keys = self.ledger, self.touched
        applied_table, starts_table, ends_table = ledger.tables
        replacements = {
            starts_table: semi_join(self.start, affected_keys, ledger.keys),
            ends_table: ledger.with_digests(affected_keys, final_state),
        }
        keys_df = affected_keys.select(*ledger.keys)
        return {applied_table: Append(self.new)} | {
            name: replace_keys(keys_df, df) if store.has(name) else df
            for name, df in replacements.items()
        }


def build_upsert(
    store: Store, table_name: str, df: DataFrame, keys_df: DataFrame
) -> Change:
    """Build a change that replaces the rows matching ``keys_df`` with ``df``, creating the table if needed."""
    return replace_rows(keys_df, df) if store.has(table_name) else df


def check_not_already_applied(store: Store, job_name: str, *ledger_tables: str) -> None:
    """Raise ``ValueError`` if any of ``ledger_tables`` exists, since the job would reapply its log rows."""
    for table_name in filter(store.has, ledger_tables):
        raise ValueError(
            f"{job_name} would apply the log rows in {table_name} a second time; give it a store of its own."
        )


@dataclass(frozen=True)
class Update:
    """Changes that are ready to commit, together with the job's result DataFrame."""

    result: DataFrame
    changes: Changes

    def commit(self, store: Store) -> DataFrame:
        store.commit(self.changes)
        return self.result
