"""Session settings, size thresholds and helpers for materialising intermediate results."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
# Split skewed join partitions at lower thresholds, even if that requires an extra shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
}


@dataclass(frozen=True)
class SizeLimit:
    """A configurable size threshold at which an operator switches strategy. It never affects exact results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


MAX_GROUP_ROWS = SizeLimit("spark.tracklake.maxGroupRows", 100_000)
MAX_TILE_ROWS = SizeLimit("spark.tracklake.maxTileRows", 16_384)
MAX_COPIED_ROWS = SizeLimit("spark.tracklake.maxCopiedRows", 1 << 19)
MAX_BROADCAST_BYTES = SizeLimit("spark.tracklake.maxBroadcastBytes", 32 << 20)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the defaults the jobs are tuned for; ``settings`` override them."""
    builder = SparkSession.builder.appName("tracklake").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply each setting unless it is already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def enable_skew_join_optimization(spark: SparkSession) -> None:
    set_defaults(spark, SKEW_SETTINGS)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tracklake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, as_table: bool = False) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it is computed once and survives executor loss.

    A checkpoint retains the optimiser's size estimate, which grows without bound in iterative self-joins;
    ``as_table`` writes Parquet instead, so the estimate comes from the actual file size.
    """
    spark = df.sparkSession
    if as_table:
        path = new_scratch_dir(spark, "table")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    get_shared_dir(spark)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, as_table: bool = False, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``df`` and collect its row count (``rows``) and any extra ``metrics`` in the same pass.

    Retried tasks may be double-counted: minima and maxima are exact, but counts and sums are upper bounds.
    """
    observation = Observation()
    metric_exprs = [
        column.alias(name) for name, column in {"rows": F.count("*"), **metrics}.items()
    ]
    materialized = materialize(df.observe(observation, *metric_exprs), as_table)
    return materialized, observation.get


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, whose cost adaptive coalescing does not account for."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` across all cores before a step that has high fan-out or is expensive per row."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def broadcast_if_small(df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_in_bytes`` is within the threshold, and a sort-merge join otherwise.

    Without a hint, Spark might broadcast the other side, whose size it underestimates after an explode.
    """
    return df.hint(
        "broadcast"
        if size_in_bytes <= MAX_BROADCAST_BYTES.of(df.sparkSession)
        else "merge"
    )


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialise the right side of a join and broadcast it if it is small, to avoid shuffling the left side.

    Adaptive execution would also determine the size, but only after shuffling both sides.
    """
    materialized, metrics = materialize_with_metrics(
        df, size=F.sum(_bytes(F.struct("*"), df.schema))
    )
    return broadcast_if_small(materialized, metrics["size"] or 0)


def _bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(data_type, StructType):
        varlen_fields = [
            field
            for field in data_type
            if isinstance(field.dataType, (StructType, ArrayType, StringType))
        ]
        return sum(
            (_bytes(value[field.name], field.dataType) for field in varlen_fields),
            F.lit(8 + 8 * len(data_type)),
        )
    if isinstance(data_type, ArrayType):
        size = F.aggregate(
            value,
            F.lit(16),
            lambda total, item: total + 8 + _bytes(item, data_type.elementType),
        )
        return F.coalesce(size, F.lit(0))
    return (
        F.coalesce(F.octet_length(value), F.lit(0))
        if isinstance(data_type, StringType)
        else F.lit(0)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        schema=to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def run_in_parallel(spark: SparkSession, actions: Sequence[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_with_tasks(module_name: str) -> None:
    """Pickle a module's functions by value, so the package does not have to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
