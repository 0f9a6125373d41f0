"""Building blocks for nearest-neighbour search: bounded-size tiles and top-k results over deduplicated items.

Items with equal values are deduplicated into one row with a single ``key`` and their lowest ``ids``. Queries and
candidates are paired in *tiles* of at most roughly ``spark.tracklake.maxTileRows`` rows per side. NumPy scores each
tile in small batches of queries, and the task emits only each query's top ids, as one array of *hits*.

Tiles are built with a shuffle only while the replication factor is low. Otherwise the candidates are written once to
``packs``, and each task scores its queries across many tiles while maintaining a running top-k.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.functions.values import nested_literal
from tracklake.functions.vectors import fingerprint
from tracklake.operators.keyed import semi_join, allow_skew_join, stack, anti_join
from tracklake.operators.neighbors.packs import meet_packs, rows_per_pack, store_packs
from tracklake.operators.neighbors.scoring import Shortlists, list_lengths
from tracklake.operators.ordering import top_per_group
from tracklake.session import (
    MAX_BROADCAST_BYTES,
    MAX_COPIED_ROWS,
    MAX_TILE_ROWS,
    materialize,
    materialize_with_metrics,
    get_parallelism,
    ship_with_tasks,
)

ship_with_tasks(__name__)

# A hit's cost is its negated score, so an ascending sort puts the best hits first and breaks ties by lower id.
HITS_SCHEMA = (
    "key string, wanted int, hits array<struct<cost: double, item_id: bigint>>"
)

TileFunction = Callable[[pa.Table, pa.Table], pa.Table]
# (cell, query count, candidate count) for each cell.
Sizes = list[tuple[int, int, int]]

# Bounds on the average replication factor allowed in a shuffle. The limit grows with the pack reads the shuffle avoids.
_FEWEST_COPIES, _MOST_COPIES = 2, 16
_READS_PER_COPY = 32
# Approximate number of cell references a chunk may hold per row of capacity.
_CELLS_PER_CHUNK_ROW = 256
_KEY_BYTES = 56


@dataclass(frozen=True)
class PackedCandidates:
    """Candidates that have already been written to ``packs``."""

    packs: DataFrame


def with_value_key(items: DataFrame) -> DataFrame:
    return items.withColumn("key", fingerprint("value"))


def group_copies(items: DataFrame, max_ids: int) -> DataFrame:
    """Deduplicate (``item_id``, ``value``) rows into one row per value, with its ``key`` and lowest ``max_ids`` ids.

    Ties are broken by lower id, so the dropped duplicates can never be in a query's top ``max_ids``.
    """
    lowest_id_items = top_per_group(
        with_value_key(items), ["key"], ["item_id"], max_ids
    )
    ids = F.sort_array(F.collect_list("item_id"))
    return lowest_id_items.groupBy("key").agg(
        F.first("value").alias("value"), ids.alias("ids")
    )


def group_stored_copies(items: DataFrame, max_ids: int) -> DataFrame:
    """Return the rows of ``group_copies`` for materialized items, in a form that is cheap to read repeatedly."""
    singletons = with_value_key(items).select(
        "key", "value", F.array("item_id").alias("ids")
    )
    return merge_duplicate_keys(
        singletons,
        lambda rows: group_copies(
            rows.selectExpr("ids[0] AS item_id", "value"), max_ids
        ),
    )


def merge_duplicate_keys(
    materialized_df: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``merge(materialized_df)`` in a form that is cheap to read repeatedly.

    ``merge`` must leave rows with a unique ``key`` unchanged. Only rows with duplicate keys are shuffled and written,
    unless there are too many such keys to broadcast.
    """
    duplicate_keys, metrics = materialize_with_metrics(
        materialized_df.groupBy("key").count().filter("count > 1"), as_table=True
    )
    if not metrics["rows"]:
        return materialized_df
    if metrics["rows"] * _KEY_BYTES > MAX_BROADCAST_BYTES.of(
        materialized_df.sparkSession
    ):
        return materialize(merge(materialized_df))
    keys = F.broadcast(duplicate_keys.select("key"))
    return stack(
        [
            anti_join(materialized_df, keys, ["key"]),
            materialize(merge(semi_join(materialized_df, keys, ["key"]))),
        ]
    )


def merge_hits(hits: DataFrame) -> DataFrame:
    """Merge per-tile hits into the top ``wanted`` hits for each query."""
    top_hits = F.slice(
        F.sort_array(F.flatten(F.collect_list("hits"))), 1, F.col("wanted")
    )
    return hits.groupBy("key", "wanted").agg(top_hits.alias("hits"))


def floors(merged_hits: DataFrame) -> DataFrame:
    """Return the minimum score a new hit must reach, for each query that already has ``wanted`` hits."""
    return merged_hits.select(
        "key", (-F.try_element_at("hits", "wanted")["cost"]).alias("floor")
    ).dropna()


def answer_queries(queries: DataFrame, merged_hits: DataFrame, k: int) -> DataFrame:
    """Join hits on ``key`` and return the top ``k`` per ``query_id`` that are not ``excluded``, ranked by ``place``."""
    top_ids = F.slice(F.array_except("ids", "excluded"), 1, k)
    cost = F.element_at("hits", F.array_position("ids", F.col("item_id")).cast("int"))[
        "cost"
    ]
    # A left join stops Spark from broadcasting the queries, which would put all duplicates of a key in one task.
    return (
        queries.select("query_id", "key", "excluded")
        .join(allow_skew_join(merged_hits, ["key"]), "key", "left")
        .withColumn("ids", F.col("hits.item_id"))
        .select(
            "query_id", "ids", "hits", F.posexplode(top_ids).alias("index", "item_id")
        )
        .select(
            "query_id",
            (F.col("index") + 1).cast("bigint").alias("place"),
            "item_id",
            (0 - cost).alias("score"),
        )
    )


def as_own_queries(items: DataFrame) -> DataFrame:
    """Convert each item to a query that excludes the item itself from its results."""
    return with_value_key(items).select(
        F.col("item_id").alias("query_id"), "key", F.array("item_id").alias("excluded")
    )


def for_searches(
    candidates: DataFrame, num_searches: int, rows: int
) -> DataFrame | PackedCandidates:
    """Pack candidates once for reuse across searches, unless ``rows`` (both sides combined) is small enough to shuffle."""
    if num_searches * _FEWEST_COPIES * rows <= MAX_COPIED_ROWS.of(
        candidates.sparkSession
    ):
        return candidates
    counts = sorted(candidates.groupBy("cell").count().collect())
    return PackedCandidates(
        _packs(
            candidates, [(cell, 0, num_candidates) for cell, num_candidates in counts]
        )
    )


def score_tiles(
    queries: DataFrame,
    candidates: DataFrame | PackedCandidates,
    score: TileFunction,
    schema: str = HITS_SCHEMA,
) -> DataFrame:
    """Apply ``score`` to tiles that pair each query exactly once with every candidate in its ``cells``.

    Each candidate belongs to one ``cell``. Both DataFrames need a ``key`` and are read repeatedly. One row of counts
    per cell is collected to the driver, so callers must bound the number of cells. Cells can be any size, as each is
    split into as many tiles as needed.
    """
    if isinstance(candidates, PackedCandidates):
        num_cells = F.size("cells")
        num_chunks = _chunks(
            queries.sparkSession,
            *queries.agg(
                F.count_if(num_cells > 0), F.zeroifnull(F.sum(num_cells))
            ).first(),
        )
        return _score_packs(
            queries, max(num_chunks, 1), candidates.packs, score, schema
        )
    probes = queries.withColumn("cell", F.explode("cells")).drop("cells")
    cell_sizes, total_queries = _sizes(queries, candidates)
    grid, num_tiles, shuffle_rows = _grids(queries.sparkSession, cell_sizes)
    num_chunks = _chunks(
        queries.sparkSession,
        total_queries,
        sum(num_queries for _, num_queries, _ in cell_sizes),
    )
    max_replication = min(
        max(num_chunks / _READS_PER_COPY, _FEWEST_COPIES), _MOST_COPIES
    )
    max_shuffle_rows = max_replication * (
        total_queries + sum(num_candidates for *_, num_candidates in cell_sizes)
    )
    if shuffle_rows > max(max_shuffle_rows, MAX_COPIED_ROWS.of(queries.sparkSession)):
        return _score_packs(
            queries, num_chunks, _packs(candidates, cell_sizes), score, schema
        )
    num_partitions = max(1, min(num_tiles, get_parallelism(queries.sparkSession)))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        """Hash-partition rows along one grid axis, replicate them along the other, and group them by tile."""
        tiled = (
            df.withColumn("grid", grid)
            .withColumn(
                hash_axis,
                F.pmod(F.xxhash64("key"), F.col("grid")[hash_axis]).cast("int"),
            )
            .withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), F.col("grid")[replicate_axis] - 1)),
            )
            .selectExpr(*df.columns, "grid.first + chunk * grid.block + block")
        )
        # Both sides may derive from the same DataFrame; ``toDF`` gives each the distinct columns that cogroup requires.
        return (
            tiled.toDF(*df.columns, "tile")
            .repartitionById(num_partitions, "tile")
            .groupBy("tile")
        )

    def score_if_nonempty(tile_queries, tile_candidates):
        if tile_queries.num_rows and tile_candidates.num_rows:
            return score(tile_queries, tile_candidates).cast(arrow_schema)
        return arrow_schema.empty_table()

    cogrouped = group_by_tile(probes, "chunk", "block").cogroup(
        group_by_tile(candidates, "block", "chunk")
    )
    return cogrouped.applyInArrow(score_if_nonempty, schema)


def _chunks(spark: SparkSession, num_queries: int, num_probes: int) -> int:
    return math.ceil(
        max(num_queries, num_probes / _CELLS_PER_CHUNK_ROW) / MAX_TILE_ROWS.of(spark)
    )


def _sizes(queries: DataFrame, candidates: DataFrame) -> tuple[Sizes, int]:
    """Return the sizes of cells with both queries and candidates, and the number of queries that probe any cell."""
    probes = queries.select(F.posexplode("cells").alias("nth", "cell"))
    combined = stack([probes, candidates.selectExpr("cell", "1 AS offers")])
    counts = (
        combined.groupBy("cell")
        .agg(F.count("nth"), F.count("offers"), F.count_if(F.col("nth") == 0))
        .collect()
    )
    return sorted(row[:3] for row in counts if all(row[1:3])), sum(
        row[3] for row in counts
    )


def _grids(spark: SparkSession, cell_sizes: Sizes) -> tuple[Column, int, int]:
    """Return a column with the tile grid of each row's cell, the total tile count, and the total rows across tiles.

    A grid holds the ``first`` tile id and the counts of query ``chunk``s and candidate ``block``s. Chunks shrink until
    every core has a tile, but not so far that replicating the candidates costs more than scoring them.
    """
    block_rows = MAX_TILE_ROWS.of(spark)
    queries_per_core = sum(
        num_queries * math.ceil(num_candidates / block_rows)
        for _, num_queries, num_candidates in cell_sizes
    ) / get_parallelism(spark)
    chunk_rows = min(block_rows, max(block_rows / 8, queries_per_core))
    grids, num_tiles, shuffle_rows = {}, 0, 0
    for cell, num_queries, num_candidates in cell_sizes:
        num_chunks = math.ceil(num_queries / chunk_rows)
        num_blocks = math.ceil(num_candidates / block_rows)
        grids[cell] = {"first": num_tiles, "chunk": num_chunks, "block": num_blocks}
        num_tiles += num_chunks * num_blocks
        shuffle_rows += num_queries * num_blocks + num_candidates * num_chunks
    return (
        _lookup_by_cell(grids, "struct<first: int, chunk: int, block: int>"),
        num_tiles,
        shuffle_rows,
    )


def _lookup_by_cell(values: dict[int, dict[str, int]], data_type: str) -> Column:
    by_cell = [values.get(cell) for cell in range(max(values, default=0) + 1)]
    return F.get(nested_literal(by_cell, f"array<{data_type}>"), F.col("cell"))


def _packs(candidates: DataFrame, cell_sizes: Sizes) -> DataFrame:
    """Write the candidates of the given cells to packs, splitting large cells and combining small ones."""
    pack_rows = rows_per_pack(candidates)
    pack_ranges = {}
    num_packs = 0
    remaining_capacity = 0
    for cell, _, num_candidates in cell_sizes:
        num_parts = math.ceil(num_candidates / pack_rows)
        if num_candidates > remaining_capacity:
            num_packs = num_packs + num_parts
            remaining_capacity = pack_rows
        pack_ranges[cell], remaining_capacity = {
            "first": num_packs - num_parts,
            "parts": num_parts,
        }, remaining_capacity - num_candidates
    assigned = candidates.withColumn(
        "_place", _lookup_by_cell(pack_ranges, "struct<first: int, parts: int>")
    ).dropna(subset="_place")
    pack_id = F.col("_place.first") + F.pmod(F.xxhash64("key"), "_place.parts").cast(
        "int"
    )
    return store_packs(
        assigned.select(*candidates.columns, pack_id.alias("pack")), num_packs
    )


def _score_packs(
    queries: DataFrame,
    num_chunks: int,
    packs: DataFrame,
    score: TileFunction,
    schema: str,
) -> DataFrame:
    def score_each_tile(
        chunk: pa.Table, pack_tables: Iterator[pa.Table]
    ) -> Iterator[pa.Table]:
        query_table = chunk.drop_columns("cells")
        return (
            score(query_table.take(row_indices), tile_candidates)
            for row_indices, tile_candidates in _tiles(chunk, pack_tables)
        )

    def accumulate_top_k(
        chunk: pa.Table, pack_tables: Iterator[pa.Table]
    ) -> Iterator[pa.Table]:
        chunk = chunk.sort_by("wanted")
        top_k = Shortlists(chunk["wanted"].to_numpy(), chunk["floor"].to_numpy())
        query_table = chunk.drop_columns(["cells", "key", "floor"])
        for row_indices, tile_candidates in _tiles(chunk, pack_tables):
            tile_queries = (
                query_table
                if len(row_indices) == len(query_table)
                else query_table.take(row_indices)
            )
            scored = score(
                tile_queries.append_column("key", [row_indices]).append_column(
                    "floor", [top_k.floor[row_indices]]
                ),
                tile_candidates,
            )
            costs, item_ids = (
                field.to_numpy() for field in pc.list_flatten(scored["hits"]).flatten()
            )
            top_k.add(
                np.repeat(scored["key"].to_numpy(), list_lengths(scored["hits"])),
                costs,
                item_ids,
            )
        yield chunk.select(["key", "wanted"]).append_column("hits", top_k.hits())

    # Co-locate queries that probe the same cells, so each chunk reads few packs and produces large tiles.
    partitioned = queries.filter(F.size("cells") > 0).repartitionByRange(
        num_chunks, F.col("cells")[0], F.xxhash64("key")
    )
    return meet_packs(
        partitioned,
        packs,
        accumulate_top_k if schema == HITS_SCHEMA else score_each_tile,
        schema,
    )


def _tiles(
    chunk: pa.Table, packs: Iterator[pa.Table]
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Yield (query row indices, candidates) for each cell of each pack, skipping cells the chunk does not probe."""
    probed_cells = pc.list_flatten(chunk["cells"]).to_numpy()
    order = probed_cells.argsort(kind="stable")
    probed_cells, row_indices = (
        probed_cells[order],
        np.repeat(np.arange(len(chunk)), list_lengths(chunk["cells"]))[order],
    )
    for pack in packs:
        cells, offsets, lengths = np.unique(
            pack["cell"].to_numpy(), return_index=True, return_counts=True
        )
        probe_starts, probe_ends = (
            np.searchsorted(probed_cells, cells, side) for side in ("left", "right")
        )
        for probe_start, probe_end, offset, length in zip(
            probe_starts, probe_ends, offsets, lengths
        ):
            if probe_start < probe_end:
                yield row_indices[probe_start:probe_end], pack.slice(offset, length)
