"""How many items contain each of many terms, without a row for any match.

An item contains a term if the term begins one of its suffixes, and in sorted order those suffixes form one range. So
all suffixes are sorted together with the two ends of each term's range, and a total is the difference of a running sum
at these ends. To count an item once however often it has the term, each two of its suffixes that are neighbours in its
own order cancel one count at their common prefix (Hui, 1992): of n suffixes in a range, n - 1 are cancelled inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.operators.keyed import stack
from tracklake.operators.ordering import (
    has_skewed_group,
    with_running_aggregates,
    sum_before,
)
from tracklake.session import materialize_with_metrics, repartition_across_cores

# No UTF-8 text has this byte, so a term followed by it sorts after all that begin with the term.
_UPPER_BOUND_BYTE = b"\xff"


def containing_totals(
    terms: DataFrame, items: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Each distinct ``term``, taken literally, with the ``total`` weight of the items that have it in their ``texts``.

    A term counts only the items that agree with it in ``keys``. Null terms give no row, and null texts hold nothing.
    The work is in step with the bytes of all texts, times those of the longest term.
    """
    terms = terms.select(*keys, "term").dropna(subset="term").distinct()
    terms, of_terms = materialize_with_metrics(
        terms, depth=F.max(F.octet_length("term"))
    )
    start = F.col("term").cast("binary")
    ends = F.posexplode(
        F.array(start, F.concat(start, F.lit(_UPPER_BOUND_BYTE)))
    ).alias("end", "stretch")
    entries = suffix_entries(
        items.select(*keys, "texts", weight.alias("weight")),
        keys,
        of_terms["depth"] or 0,
    )
    rows, measured = materialize_with_metrics(
        stack([entries, terms.select(*keys, "term", ends)]), as_table=True
    )
    ends_first = ["stretch", F.asc_nulls_last("end")]
    hot = has_skewed_group(rows, keys, measured["rows"])
    summed = with_running_aggregates(
        rows, keys, ends_first, {"below": sum_before("weight")}, hot
    )
    difference = F.sum(
        F.when(F.col("end") == 0, -F.col("below")).otherwise(F.col("below"))
    )
    return (
        summed.dropna(subset="end")
        .groupBy(*keys, "term")
        .agg(difference.alias("total"))
    )


def suffix_entries(items: DataFrame, keys: Sequence[str], depth: int) -> DataFrame:
    """Each distinct ``stretch`` of up to ``depth`` bytes with the ``weight`` of its suffixes less the cancelled."""

    def suffixes_of(text: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(text) + 1),
            lambda at: F.substring(text, at, depth),
        )

    suffixes = F.sort_array(
        F.flatten(
            F.transform(F.array_compact("texts").cast("array<binary>"), suffixes_of)
        )
    )
    # A generated column is computed once; a plain one might be computed again for each use.
    listed = repartition_across_cores(items).select(
        *keys, "weight", F.explode(F.array(suffixes)).alias("suffix")
    )
    following = F.slice("suffix", 2, F.size("suffix")).alias("following")
    pairs = listed.select(*keys, "weight", F.inline(F.arrays_zip("suffix", following)))
    shared = _longest_common_prefix(F.col("suffix"), F.col("following"), depth)
    signed = F.stack(F.lit(2), "suffix", "weight", shared, -F.col("weight")).alias(
        "stretch", "weight"
    )
    summed = (
        pairs.select(*keys, signed)
        .groupBy(*keys, "stretch")
        .agg(F.sum("weight").alias("weight"))
    )
    return summed.filter(F.col("stretch").isNotNull() & (F.col("weight") != 0))


def _longest_common_prefix(one: Column, other: Column, depth: int) -> Column:
    """By bisection of its length; null if ``other`` is."""

    def extend(length: Column, step: Column) -> Column:
        longer = length + step
        return F.when(
            F.substring(one, 1, longer) == F.substring(other, 1, longer), longer
        ).otherwise(length)

    steps = [1 << bit for bit in reversed(range(max(depth.bit_length(), 1)))]
    return F.substring(other, 1, F.aggregate(F.lit(steps), F.lit(0), extend))
