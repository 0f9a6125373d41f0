"""Counters clamped at zero, computed without replaying their steps sequentially.

Any sequence of steps has the effect ``x -> max(x + net, floor)``: an increment has net 1 and no floor, and a decrement
has net -1 and floor 0. Consecutive effects compose into one of the same form, whose floor is the maximum of each floor
plus all subsequent nets. This needs only a running sum and a maximum, and applies equally to stored effects that are
pre-aggregated by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators.ordering import descending, with_running_aggregates, sum_before


def step_effects(df: DataFrame, is_increment_col: str) -> DataFrame:
    """Add ``net``, ``floor`` and ``actions`` to rows that each represent one increment or decrement."""
    is_increment = F.col(is_increment_col)
    effect = {
        "net": F.when(is_increment, 1).otherwise(-1),
        "floor": F.when(~is_increment, 0),
        "actions": F.lit(1),
    }
    return df.withColumns(
        {name: value.cast("bigint") for name, value in effect.items()}
    )


def effect_of_steps(increment_flags: Column) -> Column:
    """Reduce a short, ordered array of steps to a struct of ``net``, ``floor`` and ``actions``."""

    def apply_step(acc: Column, is_increment: Column) -> Column:
        floor = F.when(is_increment, acc["floor"] + 1).otherwise(
            F.greatest(acc["floor"] - 1, F.lit(0))
        )
        net = acc["net"] + F.when(is_increment, 1).otherwise(-1)
        return F.struct(
            net.alias("net"),
            floor.alias("floor"),
            (acc["actions"] + 1).alias("actions"),
        )

    return F.aggregate(
        increment_flags,
        F.expr("struct(0L AS net, bigint(NULL) AS floor, 0L AS actions)"),
        apply_step,
    )


def combine_effects(
    effects: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot: bool | None = None,
) -> DataFrame:
    """Compose each group's effects, ordered by ``order_by``, into a single effect."""
    with_net_after = with_running_aggregates(
        effects, keys, descending(order_by), {"_net_after": sum_before("net")}, hot
    )
    return with_net_after.groupBy(*keys).agg(
        F.sum("net").alias("net"),
        F.max(F.col("floor") + F.col("_net_after")).alias("floor"),
        F.sum("actions").alias("actions"),
    )


def apply_effect(start_col: str) -> Column:
    """Return the counter value after applying the row's effect to ``start_col``."""
    return F.greatest(F.col(start_col) + F.col("net"), "floor")
