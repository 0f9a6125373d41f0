"""Key-based table layouts: hash partitioning to limit write amplification, and bucketing for shuffle-free joins.

``Store.commit`` accepts the write specifications defined here in place of a plain DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake.operators.keyed import stack, update_columns, anti_join
from tracklake.session import SizeLimit
from tracklake.sources import files

PARTITION_BYTES = SizeLimit("spark.tracklake.partitionBytes", 128 << 20)
MIN_PARTITIONS = 32

_PARTITION_COLUMN = "key_partition"


@dataclass(frozen=True)
class Partitioned:
    """A table overwrite of about ``size_in_bytes``, partitioned by ``key`` for later ``PartitionRewrite`` updates."""

    rows: DataFrame
    key: str
    size_in_bytes: int


@dataclass(frozen=True)
class PartitionRewrite:
    """A ``change`` that affects only the rows that match ``keys``.

    Only the partitions containing those keys are read, passed to ``change`` and rewritten. A table that is not yet
    partitioned by the last column of ``keys``, or has outgrown its partitions, is fully rewritten once.
    """

    keys: DataFrame
    change: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FolderRewrite:
    """Like ``PartitionRewrite``, but preserves the table's layout, so ``keys`` may use any of its columns.

    The key columns are scanned to find the folders with matching rows, and only those are rewritten. If the table is
    partitioned by one of the key columns, the other partitions are pruned from the scan. If no rows match, nothing is
    written unless the change ``adds`` rows.
    """

    keys: DataFrame
    change: Callable[[DataFrame], DataFrame]
    adds: bool = False


@dataclass(frozen=True)
class Bucketed:
    """A table overwrite, bucketed and sorted by ``key``. The next change to the table discards the bucketing."""

    rows: DataFrame
    key: str
    buckets: int


def upsert(updates: DataFrame, key: str, insert: bool = False) -> PartitionRewrite:
    """Build a partition rewrite that applies ``update_columns`` to a stored table."""
    return PartitionRewrite(
        updates.select(key), lambda df: update_columns(df, updates, [key], insert)
    )


def replace_keys(keys: DataFrame, new_rows: DataFrame) -> PartitionRewrite:
    """Build a rewrite that replaces all rows matching ``keys`` with ``new_rows``, whose keys must be in ``keys``."""
    return PartitionRewrite(
        keys, lambda df: stack([anti_join(df, keys, keys.columns), new_rows])
    )


def delete_rows(keys: DataFrame) -> FolderRewrite:
    return FolderRewrite(keys, lambda df: anti_join(df, keys, keys.columns))


def update_rows(updates: DataFrame, keys: list[str]) -> FolderRewrite:
    """Build a rewrite that applies ``update_columns`` to a stored table, preserving its layout."""
    return FolderRewrite(
        updates.select(*keys), lambda df: update_columns(df, updates, keys)
    )


def replace_rows(keys: DataFrame, new_rows: DataFrame) -> FolderRewrite:
    """Like ``replace_keys``, but preserves the table's layout."""
    return FolderRewrite(keys, replace_keys(keys, new_rows).change, adds=True)


def estimate_partition_count(spark: SparkSession, size_in_bytes: int) -> int:
    return math.ceil(size_in_bytes / PARTITION_BYTES.of(spark))


@dataclass(frozen=True)
class Partitions:
    """Hash partitioning on ``key`` into ``count`` partitions, with one folder per non-empty partition."""

    key: str
    count: int

    @classmethod
    def for_size(cls, spark: SparkSession, key: str, size_in_bytes: int) -> Partitions:
        return cls(
            key, max(MIN_PARTITIONS, estimate_partition_count(spark, size_in_bytes))
        )

    def _number(self) -> Column:
        # Cast to string so that a key has the same hash regardless of its integer type.
        return F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(self.count))

    def holding(self, keys: DataFrame) -> set[str]:
        """Return the names of the partition folders that ``keys`` hash to."""
        return {
            f"{_PARTITION_COLUMN}={number}"
            for (number,) in keys.select(self._number()).distinct().collect()
        }

    def write(self, df: DataFrame, path: str) -> list[str]:
        """Write sorted files and return their partition folder names. Skewed partitions are split across tasks."""
        rebalanced = df.withColumn(_PARTITION_COLUMN, self._number()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced.sortWithinPartitions(_PARTITION_COLUMN, self.key).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)
        return [
            folder.rpartition("/")[2]
            for folder in partition_folders(df.sparkSession, path)
        ]


def partition_folders(spark: SparkSession, path: str) -> list[str]:
    return files.glob(spark, f"{path}/{_PARTITION_COLUMN}=*")


@dataclass(frozen=True)
class Buckets:
    """Registers each folder as an external table named after it, as Spark reads bucketing only from its catalog."""

    key: str
    count: int

    def write(self, df: DataFrame, path: str) -> None:
        writer = (
            df.repartition(self.count, self.key)
            .write.bucketBy(self.count, self.key)
            .sortBy(self.key)
        )
        writer.saveAsTable(
            _table_name(path),
            format="parquet",
            path=files.qualify_path(df.sparkSession, path),
        )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the bucketed table, registering it in the session catalog if needed."""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_table_name(path)} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS LOCATION :path",
            {"path": files.qualify_path(spark, path)},
        )
        return spark.table(_table_name(path))


def _table_name(path: str) -> str:
    return "_".join(["tracklake", *path.split("/")[-2:]])
