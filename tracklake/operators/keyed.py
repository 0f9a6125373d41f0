"""Key-based operations implemented as joins: foreign key lookups, updates and upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.session import MAX_GROUP_ROWS, prepare_lookup


def stack(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping None entries and filling missing columns with nulls."""
    existing_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), existing_dfs
    )


def allow_skew_join(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepare ``table`` as the right side of a join whose left side may be skewed. Its data is unchanged.

    Spark splits a skewed key across tasks only if both join sides come directly from a shuffle. A side that was just
    grouped by the join keys needs no shuffle, which would leave the skewed key in a single task. Wrapping the keys in
    a no-op expression hides that partitioning, at the cost of one extra shuffle of the small side.
    """
    return table.withColumns({key: F.least(key, key) for key in keys})


def flag_existing_keys(
    df: DataFrame, table: DataFrame | None, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag rows whose key exists in ``table``, which must be unique on ``keys``. If it is None, all flags are false."""
    if table is None:
        return df.withColumn(flag_col, F.lit(False))
    existing_keys = table.select(*keys, F.lit(True).alias(flag_col))
    return df.join(allow_skew_join(existing_keys, keys), list(keys), "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def anti_join(df: DataFrame, table: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``table``, preserving column order."""
    return (
        df
        if table is None
        else df.join(table.select(*keys), list(keys), "left_anti").select(*df.columns)
    )


def semi_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``table``, preserving column order."""
    return df.join(table.select(*keys), list(keys), "left_semi").select(*df.columns)


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Inner join on ``keys``, spreading each skewed key of ``df`` over as many tasks as needed by hashing ``salt_col``.

    Spark detects skew by compressed size, so it misses skewed keys whose rows are narrow and compress well.
    """
    num_salts = F.ceil(F.count("*") / MAX_GROUP_ROWS.of(df.sparkSession)).alias(
        "_lanes"
    )
    skewed_keys = prepare_lookup(df.groupBy(*keys).agg(num_salts).filter("_lanes > 1"))
    left, right = (
        side.join(skewed_keys, list(keys), "left").fillna(1, "_lanes")
        for side in (df, table)
    )
    left = left.withColumn("_lane", F.pmod(F.xxhash64(salt_col), "_lanes"))
    right = right.withColumn("_lane", F.explode(F.expr("sequence(0L, _lanes - 1)")))
    return left.join(right, [*keys, "_lane"]).drop("_lanes", "_lane")


def update_columns(
    table: DataFrame, updates: DataFrame, keys: Sequence[str], upsert: bool = False
) -> DataFrame:
    """Update matching rows with the values in ``updates``, including nulls. Other rows and columns are unchanged.

    ``updates`` must have one row per key. With ``upsert``, keys missing from ``table`` are inserted as new rows.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    packed_updates = updates.select(*keys, F.struct(*update_cols).alias("_update"))
    joined = table.join(packed_updates, list(keys), "full" if upsert else "left")
    update = F.col("_update")
    current_values = {name: F.col(name) for name in table.columns}
    new_values = {
        name: F.when(update.isNotNull(), update[name]).otherwise(
            current_values.get(name)
        )
        for name in update_cols
    }
    return joined.select(
        *[value.alias(name) for name, value in (current_values | new_values).items()]
    )


def with_counts(
    df: DataFrame, table: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Add the number of ``table`` rows matching each row's key, or 0 if none. Counts are aggregated before the join."""
    counts = table.groupBy(*keys).agg(F.count("*").alias(count_col))
    return df.join(counts, list(keys), "left").withColumn(
        count_col, F.coalesce(count_col, F.lit(0))
    )


def next_free_id(id_col: str, *tables: DataFrame | None) -> int:
    """Return the next positive id after the maximum ``id_col`` value across ``tables``."""
    id_dfs = [table.select(id_col) for table in tables if table is not None]
    max_id = stack(id_dfs).agg(F.max(id_col)).first()[0] if id_dfs else None
    return max(max_id or 0, 0) + 1


def row_counts(
    tables: dict[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return one row per table with its row count, including empty tables."""
    labelled = [
        table.select(F.lit(name).alias(label_col), F.lit(1).alias(count_col))
        for name, table in tables.items()
    ]
    zero_counts = (
        labelled[0]
        .sparkSession.range(1, numPartitions=1)
        .select(
            F.explode(F.lit(list(tables))).alias(label_col), F.lit(0).alias(count_col)
        )
    )
    return (
        stack([*labelled, zero_counts])
        .groupBy(label_col)
        .agg(F.sum(count_col).alias(count_col))
    )
