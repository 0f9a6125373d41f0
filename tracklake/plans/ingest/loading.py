"""Shared loader utilities for assigning an outcome to each incoming row and reporting the outcomes.

A loader casts a file's data rows and records why a row is invalid in a ``rejection`` column.
Valid rows are deduplicated by key: one is selected by file order and the rest are marked ``repeated``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators.keyed import flag_existing_keys
from tracklake.session import MAX_BROADCAST_BYTES, prepare_lookup, materialize
from tracklake.sources.extracts import FILE_ORDER, Extracts
from tracklake.sources.schemas import SCHEMAS
from tracklake.sources.store import Append, Changes, Store

# Returns a table's current rows, or None if the table does not exist yet.
Tables = Callable[[str], DataFrame | None]

# Tables other than accounts that reference user ids.
USER_ACTIVITY_TABLES = ["playlists", "reaction_log", "request_log"]

# Outcomes for valid rows. Any other outcome is a rejection reason.
APPLIED_OUTCOMES = ["inserted", "updated"]
DUPLICATE_OUTCOMES = ["already_known", "repeated"]

# Size of one key in a broadcast hash table.
_KEY_BYTES = 96


@dataclass(frozen=True)
class LoadResult:
    """All incoming rows with their ``outcome``, and the resulting rows for each target table."""

    decided: DataFrame
    tables: dict[str, DataFrame]

    def outcome_counts(self) -> DataFrame:
        return self.decided.groupBy("outcome").agg(F.count("*").alias("row_count"))

    def rejected(self) -> DataFrame:
        return self.decided.filter(
            ~F.col("outcome").isin(APPLIED_OUTCOMES + DUPLICATE_OUTCOMES)
        )

    def report(self, name: str) -> Changes:
        return {
            f"{name}_outcomes": self.outcome_counts(),
            f"{name}_rejected": self.rejected(),
        }


Loader = Callable[[Extracts, Tables], LoadResult]
# Converts a load result into the changes to commit.
Writer = Callable[[Store, LoadResult], Changes]


def appended(_: Store, result: LoadResult) -> Changes:
    return {name: Append(df) for name, df in result.tables.items()}


def current_tables(store: Store) -> Tables:
    """Return a reader that raises if a catalogue table is missing from the snapshot; other tables are optional.

    Spark estimates key column size from its share of the compressed files, so it would broadcast millions of keys
    once per load. Tables with too many rows to broadcast get a sort-merge join hint.
    """
    max_broadcast_keys = MAX_BROADCAST_BYTES.of(store.spark) // _KEY_BYTES

    def read_table(name: str) -> DataFrame | None:
        if name in USER_ACTIVITY_TABLES:
            return store.find(name)
        df = store.read(name) if name in SCHEMAS else store.find(name)
        is_large = (
            df is not None
            and store.size_in_bytes(name) > max_broadcast_keys
            and df.count() > max_broadcast_keys
        )
        return df.hint("merge") if is_large else df

    return read_table


def run_loader(
    store: Store,
    name: str,
    files: Sequence[str],
    loader: Loader,
    writer: Writer = appended,
) -> LoadResult:
    """Run one loader against the store and commit its rows together with its report.

    The report consists of ``<name>_outcomes`` (row counts per outcome), ``<name>_rejected`` (invalid rows with
    their rejection reason) and ``<name>_header_problems``.
    """
    extracts = Extracts(store.read("extract_records"), *files)
    result = loader(extracts, current_tables(store))
    store.commit(
        writer(store, result)
        | result.report(name)
        | {f"{name}_header_problems": extracts.header_problems()}
    )
    return result


def decide_inserts(
    incoming_df: DataFrame, keys: Sequence[str], existing: DataFrame | None
) -> DataFrame:
    """Mark the first valid row per new key as ``inserted``, and valid rows with existing keys as ``already_known``."""
    outcome = (
        F.when(F.col("_known"), "already_known")
        .when(F.col("_wins"), "inserted")
        .otherwise("repeated")
    )
    return _decide_outcomes(incoming_df, keys, existing, F.min, outcome)


def decide_upserts(
    incoming_df: DataFrame, keys: Sequence[str], existing: DataFrame | None
) -> DataFrame:
    """Mark the last valid row per key as ``updated`` if the key exists, otherwise as ``inserted``."""
    outcome = (
        F.when(~F.col("_wins"), "repeated")
        .when(F.col("_known"), "updated")
        .otherwise("inserted")
    )
    return _decide_outcomes(incoming_df, keys, existing, F.max, outcome)


def _decide_outcomes(
    incoming_df: DataFrame,
    keys: Sequence[str],
    existing: DataFrame | None,
    agg_func: Callable[[Column], Column],
    outcome: Column,
) -> DataFrame:
    """Assign outcomes, materializing the rows once. Deduplication aggregates only keys and positions, then joins back."""
    if list(keys) == FILE_ORDER:
        df = materialize(
            flag_existing_keys(incoming_df, existing, keys, "_known")
        ).withColumn("_wins", F.lit(True))
    else:
        df = materialize(incoming_df)
        position = F.struct(*FILE_ORDER)
        selected_df = (
            df.filter(F.col("rejection").isNull())
            .groupBy(*keys)
            .agg(agg_func(position).alias("_winner"))
        )
        df = df.join(
            prepare_lookup(flag_existing_keys(selected_df, existing, keys, "_known")),
            list(keys),
            "left",
        )
        df = df.withColumn("_wins", F.col("_winner") == position)
    return df.select(
        *incoming_df.drop("rejection").columns,
        F.coalesce("rejection", outcome).alias("outcome"),
    )


def get_applied_rows(outcomes_df: DataFrame, keep_origin: bool = False) -> DataFrame:
    """Return the inserted and updated rows, keeping the ``FILE_ORDER`` columns only if ``keep_origin`` is set."""
    applied_df = outcomes_df.filter(F.col("outcome").isin(APPLIED_OUTCOMES)).drop(
        "outcome"
    )
    return applied_df if keep_origin else applied_df.drop(*FILE_ORDER)


def reject_without_id(
    df: DataFrame, key: str, otherwise: Column | None = None
) -> DataFrame:
    """Add a ``rejection`` column: ``bad_id`` where the parsed key is null, else ``otherwise``."""
    return df.withColumn(
        "rejection", F.when(F.col(key).isNull(), "bad_id").otherwise(otherwise)
    )


def reject_unknown_tracks(
    df: DataFrame, tables: Tables, otherwise: Column | None = None
) -> DataFrame:
    """Add a ``rejection`` reason for rows whose track id is null or not in the catalogue."""
    flagged_df = flag_existing_keys(df, tables("tracks"), ["track_id"], "_track_known")
    rejection_reason = F.when(~F.col("_track_known"), "unknown_track").otherwise(
        otherwise
    )
    return reject_without_id(flagged_df, "track_id", rejection_reason).drop(
        "_track_known"
    )


def with_load_date(df: DataFrame) -> DataFrame:
    """Add the load date as a separate column to preserve the supplier's creation date."""
    return df.withColumn("loaded_on", F.current_date())
