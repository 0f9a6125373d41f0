"""Named tables on a shared file system, for jobs that modify the tables they read.

A job reads a *snapshot* (a read-only folder of ``<table>.parquet``) through a *store* (a folder of all job
output). Each write goes to a new folder, and a small JSON manifest then lists the current folders (*parts*) of
every table. Commits are therefore atomic across tables, an interrupted job leaves the previous version readable,
and nothing is ever overwritten or deleted. Only one application at a time may write to a store.
A table may be partitioned or bucketed; see ``layouts``.
"""

from __future__ import annotations

import copy
import json
import logging
import threading
import uuid
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklake.operators.keyed import semi_join
from tracklake.session import (
    enable_skew_join_optimization,
    run_in_parallel,
    new_scratch_dir,
    create_local_df,
)
from tracklake.sources import files
from tracklake.sources.csv_files import read_csv, write_csv
from tracklake.sources.layouts import (
    Bucketed,
    Buckets,
    FolderRewrite,
    Partitioned,
    Partitions,
    PartitionRewrite,
    partition_folders,
    estimate_partition_count,
)
from tracklake.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Append:
    """Rows to append to a table. Columns missing from either side are filled with nulls."""

    rows: DataFrame


@dataclass(frozen=True)
class Csv:
    """Rows that replace a table stored as CSV; ``options`` are passed to ``write_csv``."""

    rows: DataFrame
    options: dict[str, Any] = field(default_factory=dict)


Change = (
    DataFrame | Append | Csv | Partitioned | PartitionRewrite | FolderRewrite | Bucketed
)
Changes = dict[str, Change]

_EMPTY_MANIFEST = {"version": 0, "tables": {}, "marks": {}}
# Partitions may grow to this multiple of their target size before the table is repartitioned.
_MAX_GROWTH_FACTOR = 4


class Store:
    """Versioned tables committed to ``store_dir``, with reads falling back to the snapshot in ``data_dir``.

    Without ``store_dir`` the store is a new folder under ``spark.checkpoint.dir``, which makes any job a dry run.
    Without ``data_dir`` the platform's tables start empty.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, store_dir: str | None = None
    ):
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.folder = (
            store_dir.rstrip("/") if store_dir else new_scratch_dir(spark, "store")
        )
        self._lock = threading.Lock()
        self._state = _EMPTY_MANIFEST
        manifest_paths = (
            files.glob(spark, f"{self.folder}/_versions/*.json") if store_dir else []
        )
        if manifest_paths:
            self._state = json.loads(files.read_text(spark, max(manifest_paths)))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    def at(self, version: int | str) -> Store:
        """Return a view of the store for reading as of a version number or a ``draft`` ID."""
        view = copy.copy(self)
        view._state = (
            json.loads(files.read_text(self.spark, self._state_file(version)))
            if version
            else _EMPTY_MANIFEST
        )
        return view

    def is_intact(self, name: str) -> bool:
        """Return True if none of the table's folders has been purged."""
        return all(files.glob(self.spark, folder) for folder in self.locations(name))

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table."""
        if name in self._state["tables"]:
            return self._read_parts(self._state["tables"][name])
        if name not in SCHEMAS:
            raise KeyError(
                f"No job has written a table named {name!r} to {self.folder}."
            )
        if self.data_dir is None:
            return create_local_df(self.spark, [], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.snapshot_path(name))

    def has(self, name: str) -> bool:
        """Return whether a table is readable: it has been written, is in the snapshot, or starts empty."""
        if name in self._state["tables"]:
            return True
        return name in SCHEMAS and (
            self.data_dir is None
            or bool(files.glob(self.spark, self.snapshot_path(name)))
        )

    def find(self, name: str) -> DataFrame | None:
        """Return the current rows of a table, or None if it does not exist yet."""
        return self.read(name) if self.has(name) else None

    def snapshot_path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def written_tables(self) -> list[str]:
        return sorted(self._state["tables"])

    def locations(self, name: str) -> list[str]:
        """Return the folders that contain a written table's current files."""
        return [
            f"{self.folder}/{part}"
            for part in self._state["tables"].get(name, {}).get("parts", [])
        ]

    def size_in_bytes(self, name: str) -> int:
        """Return the total size of a table's current files."""
        in_snapshot = name not in self._state["tables"] and self.data_dir is not None
        folders = [self.snapshot_path(name)] if in_snapshot else self.locations(name)
        return sum(files.total_bytes(self.spark, folder) for folder in folders)

    def superseded(self) -> list[str]:
        """List the table folders that the current manifest no longer references. Purge them only while no job runs."""
        unreferenced = []
        for name, table_meta in self._state["tables"].items():
            active_parts = {tuple(part.split("/")[1:]) for part in table_meta["parts"]}
            write_ids = {part[0] for part in active_parts}
            for folder in files.glob(self.spark, f"{self.folder}/{name}/*"):
                if folder.rpartition("/")[2] not in write_ids:
                    unreferenced.append(folder)
                elif "partitions" in table_meta:
                    partition_paths = partition_folders(self.spark, folder)
                    unreferenced += [
                        path
                        for path in partition_paths
                        if tuple(path.split("/")[-2:]) not in active_parts
                    ]
        return sorted(unreferenced)

    def mark(self, name: str) -> Any:
        """Return the progress marker that a job committed with its tables, or None."""
        return self._state["marks"].get(name)

    def commit(self, changes: Changes, marks: dict[str, Any] | None = None) -> None:
        """Write all ``changes`` in parallel, then publish them atomically. A plain DataFrame replaces its table."""
        updated_tables = self._write_all(changes)
        with self._lock:
            manifest = {
                "version": self.version + 1,
                "tables": self._state["tables"] | updated_tables,
                "marks": self._state["marks"] | (marks or {}),
            }
            files.write_text_atomically(
                self.spark, self._state_file(manifest["version"]), json.dumps(manifest)
            )
            self._state = manifest
        log.info("Committed %s to %s", ", ".join(changes) or "progress", self.folder)

    def draft(self, changes: Changes) -> str:
        """Stage ``changes`` without committing them, and return a draft ID that can be passed to ``at``."""
        draft_id = uuid.uuid4().hex
        manifest = self._state | {
            "tables": self._state["tables"] | self._write_all(changes)
        }
        files.write_text_atomically(
            self.spark, self._state_file(draft_id), json.dumps(manifest)
        )
        return draft_id

    def _write_all(self, changes: Changes) -> dict[str, dict[str, Any]]:
        write_tasks = [
            partial(self._write, name, change) for name, change in changes.items()
        ]
        return dict(zip(changes, run_in_parallel(self.spark, write_tasks)))

    def _state_file(self, version: int | str) -> str:
        if isinstance(version, str):
            return f"{self.folder}/_drafts/{version}.json"
        return f"{self.folder}/_versions/{version:010d}.json"

    def _read_parts(self, table_meta: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(table_meta["schema"])
        folders = [f"{self.folder}/{part}" for part in table_meta["parts"]]
        if "csv" in table_meta:
            return read_csv(
                self.spark, folders, schema, table_meta["csv"].get("null_text", "")
            )
        if "buckets" in table_meta:
            return Buckets(**table_meta["buckets"]).read(self.spark, *folders, schema)
        if not folders:
            return create_local_df(self.spark, [], schema.toNullable().toDDL())
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(self, name: str, change: Change) -> dict[str, Any]:
        part = f"{name}/{uuid.uuid4().hex}"
        match change:
            case Append(df):
                return self._append(name, part, df)
            case PartitionRewrite():
                return self._rewrite(name, part, change)
            case FolderRewrite():
                return self._edit(name, part, change)
            case Partitioned(df, key, size_in_bytes):
                return self._write_rows(
                    part, df, [], Partitions.for_size(self.spark, key, size_in_bytes)
                )
            case Bucketed(df, key, num_buckets):
                Buckets(key, num_buckets).write(df, f"{self.folder}/{part}")
                return {
                    "parts": [part],
                    "schema": df.schema.jsonValue(),
                    "buckets": {"key": key, "count": num_buckets},
                }
            case Csv(df, options):
                write_csv(df, f"{self.folder}/{part}", **options)
                return {
                    "parts": [part],
                    "schema": df.schema.jsonValue(),
                    "csv": options,
                }
        return self._write_rows(part, change, [], None)

    def _write_rows(
        self,
        part: str,
        df: DataFrame,
        retained_parts: list[str],
        layout: Partitions | None,
    ) -> dict[str, Any]:
        """Write ``df`` and return table metadata that lists both ``retained_parts`` and the new parts."""
        if layout is None:
            df.write.parquet(f"{self.folder}/{part}")
            return {"parts": [*retained_parts, part], "schema": df.schema.jsonValue()}
        new_parts = [
            f"{part}/{partition}"
            for partition in layout.write(df, f"{self.folder}/{part}")
        ]
        return {
            "parts": retained_parts + new_parts,
            "schema": df.schema.jsonValue(),
            "partitions": asdict(layout),
        }

    def _partitions(self, name: str) -> Partitions | None:
        partition_spec = self._state["tables"].get(name, {}).get("partitions")
        return partition_spec and Partitions(**partition_spec)

    def _append(self, name: str, part: str, df: DataFrame) -> dict[str, Any]:
        existing_parts = self._state["tables"].get(name, {}).get("parts", [])
        if self.has(name):
            # The first append copies the snapshot's rows, so the written table does not depend on the snapshot.
            existing_df = (
                self.read(name).limit(0) if existing_parts else self.read(name)
            )
            df = existing_df.unionByName(df, allowMissingColumns=True)
        return self._write_rows(part, df, existing_parts, self._partitions(name))

    def _rewrite(
        self, name: str, part: str, rewrite: PartitionRewrite
    ) -> dict[str, Any]:
        key = rewrite.keys.columns[-1]
        layout = self._partitions(name)
        if layout is not None and layout.key == key:
            table_meta = self._state["tables"][name]
            affected_partitions = layout.holding(rewrite.keys)
            affected_parts = [
                path
                for path in table_meta["parts"]
                if path.rpartition("/")[2] in affected_partitions
            ]
            retained_parts = [
                path
                for path in table_meta["parts"]
                if path.rpartition("/")[2] not in affected_partitions
            ]
            affected_bytes = sum(
                files.total_bytes(self.spark, f"{self.folder}/{path}")
                for path in affected_parts
            )
            within_limit = estimate_partition_count(
                self.spark, affected_bytes
            ) <= _MAX_GROWTH_FACTOR * len(affected_partitions)
            # A hot key skews its partition in any layout, so repartition only if the whole table has grown too large.
            if (
                within_limit
                or estimate_partition_count(self.spark, self.size_in_bytes(name))
                <= _MAX_GROWTH_FACTOR * layout.count
            ):
                return self._write_rows(
                    part,
                    rewrite.change(
                        self._read_parts(table_meta | {"parts": affected_parts})
                    ),
                    retained_parts,
                    layout,
                )
        layout = Partitions.for_size(self.spark, key, self.size_in_bytes(name))
        return self._write_rows(part, rewrite.change(self.read(name)), [], layout)

    def _edit(self, name: str, part: str, rewrite: FolderRewrite) -> dict[str, Any]:
        table_meta = self._state["tables"].get(name)
        layout = self._partitions(name)
        if table_meta is None or "csv" in table_meta or "buckets" in table_meta:
            return self._write_rows(part, rewrite.change(self.read(name)), [], None)
        candidate_parts = table_meta["parts"]
        if layout is not None and layout.key in rewrite.keys.columns:
            affected_partitions = layout.holding(rewrite.keys)
            candidate_parts = [
                path
                for path in candidate_parts
                if path.rpartition("/")[2] in affected_partitions
            ]
        affected_parts = (
            self._parts_holding(table_meta | {"parts": candidate_parts}, rewrite.keys)
            if candidate_parts
            else set()
        )
        if not affected_parts and not rewrite.adds:
            return table_meta
        retained_parts = [
            path for path in table_meta["parts"] if path not in affected_parts
        ]
        return self._write_rows(
            part,
            rewrite.change(
                self._read_parts(table_meta | {"parts": sorted(affected_parts)})
            ),
            retained_parts,
            layout,
        )

    def _parts_holding(self, table_meta: dict[str, Any], keys: DataFrame) -> set[str]:
        """Return the parts with a row that matches ``keys``. The last two path segments uniquely identify a part."""
        suffix_col = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), "/", 2
        ).alias("_ending")
        matches = semi_join(
            self._read_parts(table_meta).select(*keys.columns, suffix_col),
            keys,
            keys.columns,
        )
        parts_by_suffix = {
            "/".join(path.split("/")[-2:]): path for path in table_meta["parts"]
        }
        return {
            parts_by_suffix[unquote(suffix)]
            for (suffix,) in matches.select("_ending").distinct().collect()
        }
