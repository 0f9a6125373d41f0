"""Read a log as a stream and commit each micro-batch's changes exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators.keyed import stack, anti_join
from tracklake.operators.ordering import last_per_group
from tracklake.session import (
    broadcast_if_small,
    materialize_with_metrics,
    get_parallelism,
    set_defaults,
    create_local_df,
)
from tracklake.sources import files
from tracklake.sources.schemas import SCHEMAS
from tracklake.sources.store import Append, Changes, Store

LOG_ID_COLUMNS = {"reaction_log": "reaction_id", "request_log": "request_id"}
# A staged batch is split into one file per core, subject to these minimum and maximum row counts per file.
INPUT_FILE_ROW_LIMITS = (25_000, 2_000_000)
MAX_PARTS = 16
BUCKETS = 4096
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BYTES_PER_KEY_COLUMN = 24


@dataclass(frozen=True)
class StreamSource:
    """Input location and micro-batch sizing for a stream.

    ``inbox`` is the input directory for the log's Parquet files. It defaults to the snapshot's log, if that is
    such a directory. Any other stored log is first split into files in the store, since a batch cannot be smaller
    than one file. Each batch reads files totalling at most ``batch_bytes``, regardless of the backlog. An input
    directory smaller than that is read in ``batches`` micro-batches.
    """

    inbox: str | None = None
    batches: int = 3
    batch_bytes: int = 16 << 30


def run_stream(
    store: Store,
    name: str,
    log: str,
    source: StreamSource,
    build_changes: Callable[[DataFrame], Changes],
    stateful_transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Stream the available log rows through ``stateful_transform`` and commit each batch's ``build_changes`` result.

    The batch ID is committed with the changes. If the job stops between that commit and Spark's own, Spark
    replays the batch. The stored ID shows that it is already committed, so it runs only to update the state store.
    Unless the session configures another provider, state is kept in RocksDB and need not fit in memory.
    """
    stream_dir = f"{store.folder}/_streams/{name}"
    input_dir = source.inbox or _prepare_input_dir(
        store, log, f"{stream_dir}/inbox", source.batches
    )
    set_defaults(store.spark, STATE_STORE_SETTINGS)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.mark(name) == batch_id:
            batch_df.write.format("noop").mode("append").save()
        else:
            store.commit(build_changes(batch_df), marks={name: batch_id})

    if files.total_bytes(store.spark, input_dir) > source.batch_bytes:
        rate_limit = {"maxBytesPerTrigger": source.batch_bytes}
    else:
        rate_limit = {
            "maxFilesPerTrigger": max(
                1, math.ceil(len(_log_files(store, input_dir)) / source.batches)
            )
        }
    # By default Spark ignores files more than a week older than the newest file it has read.
    reader = store.spark.readStream.options(**rate_limit, maxFileAge="36500d")
    writer = stateful_transform(
        reader.schema(SCHEMAS[log]).parquet(input_dir)
    ).writeStream.outputMode("update")
    writer = writer.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{stream_dir}/progress"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    if store.mark(name) is None:
        store.commit(
            build_changes(
                stateful_transform(create_local_df(store.spark, [], SCHEMAS[log]))
            )
        )


def _log_files(store: Store, folder: str) -> list[str]:
    return files.glob(store.spark, f"{folder}/*.parquet")


def _prepare_input_dir(store: Store, log: str, staging_dir: str, batches: int) -> str:
    """Return the snapshot's log directory if usable, else ``staging_dir`` with new rows appended in arrival order."""
    spark = store.spark
    id_column = LOG_ID_COLUMNS[log]
    if (
        store.data_dir
        and not store.locations(log)
        and len(_log_files(store, store.snapshot_path(log))) >= batches
    ):
        return store.snapshot_path(log)
    staged_df = (
        spark.read.schema(SCHEMAS[log]).parquet(staging_dir)
        if files.glob(spark, staging_dir)
        else None
    )
    pending_df = anti_join(store.read(log), staged_df, [id_column])
    row_count = pending_df.count()
    if row_count or staged_df is None:
        max_files, min_files = (
            math.ceil(row_count / batches / rows_per_file)
            for rows_per_file in INPUT_FILE_ROW_LIMITS
        )
        file_count = batches * max(1, min_files, min(max_files, get_parallelism(spark)))
        pending_df.repartitionByRange(file_count, id_column).write.mode(
            "append"
        ).parquet(staging_dir)
    return staging_dir


def _bucket(column: str) -> Column:
    return F.pmod(F.hash(column), F.lit(BUCKETS))


def sort_by_hash_bucket(rows: DataFrame, column: str) -> DataFrame:
    """Add a ``_bucket`` hash of ``column`` and sort each partition by it, so the written files allow data skipping."""
    return rows.withColumn("_bucket", _bucket(column)).sortWithinPartitions("_bucket")


def lookup_by_keys(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return the rows that match ``keys`` from a table written with ``sort_by_hash_bucket``.

    When the keys span few enough buckets, only the Parquet pages of those buckets are read.
    """
    keys, metrics = materialize_with_metrics(
        keys.distinct(), buckets=F.collect_set(_bucket(column)).cast("string")
    )
    bucket_ids = metrics["buckets"].strip("[]") or "-1"
    if bucket_ids.count(",") < BUCKETS // 8:
        table = table.filter(f"_bucket IN ({bucket_ids})")
    lookup = broadcast_if_small(
        keys, metrics["rows"] * len(keys.columns) * _BYTES_PER_KEY_COLUMN
    )
    return (
        table.join(lookup, keys.columns, "left_semi")
        .select(*table.columns)
        .drop("_bucket")
    )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A keyed table to which each batch writes only the changed rows.

    Each batch appends a part, and reads return the row from the latest part for each key. Once the table has
    ``MAX_PARTS`` parts, the next batch compacts them.
    """

    name: str
    keys: Sequence[str]
    """Rows are bucketed by the last key column, which every lookup must include."""

    def rows(self, store: Store, among: DataFrame | None = None) -> DataFrame | None:
        """Return the current rows, optionally filtered to the keys in ``among``, or None before the first batch."""
        parts = store.find(self.name)
        if parts is None:
            return None
        if among is not None:
            parts = lookup_by_keys(parts, among, self.keys[-1])
        return self._latest(parts).drop("_part", "_deleted", "_bucket")

    def upsert(
        self, store: Store, rows: DataFrame, deleted: DataFrame | None = None
    ) -> Changes:
        """Return the changes that upsert ``rows`` and delete the keys in ``deleted``."""
        tombstones = (
            None if deleted is None else deleted.withColumn("_deleted", F.lit(True))
        )
        new_part = stack(
            [rows.withColumn("_deleted", F.lit(False)), tombstones]
        ).withColumn("_part", F.lit(store.version))
        if len(store.locations(self.name)) < MAX_PARTS:
            return {self.name: Append(sort_by_hash_bucket(new_part, self.keys[-1]))}
        return {
            self.name: sort_by_hash_bucket(
                self._latest(stack([store.read(self.name), new_part])), self.keys[-1]
            )
        }

    def _latest(self, parts: DataFrame) -> DataFrame:
        return last_per_group(parts, self.keys, ["_part"]).filter(~F.col("_deleted"))
