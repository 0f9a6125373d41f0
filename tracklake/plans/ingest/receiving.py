"""Ingest new CSV deliveries and log rows into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.keyed import next_free_id, anti_join
from tracklake.operators.ordering import serial_numbers
from tracklake.session import prepare_lookup, repartition_across_cores
from tracklake.sources.deliveries import detect_content_error, cut_records, read_records
from tracklake.sources.schemas import SCHEMAS
from tracklake.sources.store import Append, Store

RECEIVED_FOLDERS_TABLE = "received_folders"
UNREADABLE_FILES_TABLE = "unreadable_files"


def receive_delivery(
    spark: SparkSession,
    data_dir: str | None,
    store_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Ingest each new folder in ``incoming_files`` as the next delivery and return the new records.

    If ``folder`` is given, its files are ingested as the next delivery instead. Records are appended to
    ``extract_records``, and missing or non-UTF-8 files to ``unreadable_files``. Each folder is ingested only once.
    """
    store = Store(spark, data_dir, store_dir)
    first_id = next_free_id(
        "delivery_id",
        *map(
            store.find,
            ("extract_records", RECEIVED_FOLDERS_TABLE, UNREADABLE_FILES_TABLE),
        ),
    )
    if folder is None:
        _ingest_incoming(store, first_id)
    elif store.mark(marker_key := f"delivery:{folder.rstrip('/')}") is None:
        delivery_id = F.lit(first_id).cast("bigint").alias("delivery_id")
        records, file_errors = (
            Append(df.select(delivery_id, "*")) for df in read_records(spark, folder)
        )
        store.commit(
            {"extract_records": records, UNREADABLE_FILES_TABLE: file_errors},
            marks={marker_key: first_id},
        )
    return store.read("extract_records").filter(F.col("delivery_id") >= first_id)


def _ingest_incoming(store: Store, first_id: int) -> None:
    incoming_df = store.read("incoming_files")
    pending_df = anti_join(
        incoming_df.select("folder_id").distinct(),
        store.find(RECEIVED_FOLDERS_TABLE),
        ["folder_id"],
    )
    deliveries_df = prepare_lookup(
        serial_numbers(pending_df, ["folder_id"], "delivery_id", first_id)
    )
    file_key = ["delivery_id", "file_name"]
    files_df = repartition_across_cores(
        incoming_df.join(deliveries_df, "folder_id").select(*file_key, "content"),
        *file_key,
    ).dropDuplicates(file_key)
    errors_df = incoming_df.join(deliveries_df, "folder_id").select(
        *file_key, detect_content_error(F.col("content")).alias("problem")
    )
    appends = {
        "extract_records": cut_records(files_df),
        UNREADABLE_FILES_TABLE: errors_df.dropna().distinct(),
        RECEIVED_FOLDERS_TABLE: deliveries_df,
    }
    store.commit({name: Append(df) for name, df in appends.items()})


def ingest_log(
    spark: SparkSession, data_dir: str | None, store_dir: str, folder: str, log: str
) -> DataFrame:
    """Append the Parquet files in ``folder`` to ``reaction_log`` or ``request_log`` and return their rows.

    Each folder is ingested only once. Duplicate log rows are harmless because all jobs deduplicate by id.
    """
    store = Store(spark, data_dir, store_dir)
    marker_key = f"{log}:{folder.rstrip('/')}"
    log_df = spark.read.schema(SCHEMAS[log]).parquet(folder)
    if store.mark(marker_key) is None:
        store.commit({log: Append(log_df)}, marks={marker_key: True})
    return log_df
