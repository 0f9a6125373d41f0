"""Audit how many documents each filter removes under every possible filter order.

The texts are scanned once, and each document is reduced to a bitmask of the filters it fails. Spark counts the masks
per ``part``. These small aggregates are used to build a decision diagram for each part, which enumerates all orders
by swapping adjacent levels. For each order, the path on which all filters pass gives the per-step counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.functions.text import null_to_empty
from tracklake.llm.decision_diagram import Counts, DecisionDiagram
from tracklake.session import enable_skew_join_optimization, materialize

# Each part's report has one row per order and step, which is 322,560 rows at this limit.
MAX_FILTERS = 8


@dataclass(frozen=True)
class Repeats:
    """Exact deduplication filter: a document fails if one with a smaller ``doc_id``, in any part, has the same ``text``.

    Texts are compared by SHA-256, with null treated as empty. Rows sharing an id are not duplicates of each other, and
    a row with a null id is neither a duplicate nor an original.
    """

    text: Column


Filters = Mapping[str, Column | Repeats]


def common_filters(text: Column) -> Filters:
    """Return five common quality filters: too short, repetitive, too much upper case, contains symbols, and duplicate."""
    text = null_to_empty(text)
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]++"), 0)
    word_count = F.size(words).cast("long")
    distinct_count = F.size(F.array_distinct(words)).cast("long")
    uppercase_count = F.octet_length(F.regexp_replace(text, "[^A-Z]++", "")).cast(
        "long"
    )
    return {
        "A": word_count < 100,
        "B": 100 * distinct_count < 80 * word_count,
        "C": 100 * uppercase_count > 10 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
        "E": Repeats(text),
    }


def failure_masks(docs: DataFrame, filters: Filters, part_col: Column) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` (empty if null) and a ``mask`` with bit ``i`` set if it fails filter ``i``.

    Each filter is a failure predicate; a null result counts as a pass. Other columns are ignored.
    """
    enable_skew_join_optimization(docs.sparkSession)
    mask, digests = F.lit(0), {}
    for bit, rule in enumerate(filters.values()):
        if isinstance(rule, Repeats):
            digests[bit] = F.unhex(F.sha2(null_to_empty(rule.text), 256)).alias(
                f"digest_{bit}"
            )
        else:
            mask += F.when(rule, 1 << bit).otherwise(0)
    base_cols = [
        F.col("doc_id"),
        null_to_empty(part_col.cast("string")).alias("part"),
        mask.alias("mask"),
    ]
    masks = docs.select(*base_cols, *digests.values())
    base_masks = masks = materialize(masks, as_table=True) if digests else masks
    for bit in digests:
        # Including doc_id in the join key spreads duplicates of one text across tasks, which avoids skew.
        join_keys = [f"digest_{bit}", "doc_id"]
        originals = base_masks.groupBy(join_keys[0]).agg(
            F.min("doc_id").alias("doc_id"), F.lit(True).alias("original")
        )
        duplicate_flag = F.when(
            F.col("original").isNull() & F.col("doc_id").isNotNull(), 1 << bit
        ).otherwise(0)
        masks = masks.join(originals.hint("merge"), join_keys, "left").withColumn(
            "mask", F.col("mask") + duplicate_flag
        )
        masks = masks.drop("original")
    return masks.select("doc_id", "part", "mask")


def audit_filters(
    docs: DataFrame, filters: Filters, part_col: Column, labels: DataFrame | None = None
) -> DataFrame:
    """Return one row of metrics per ``part``, ``filter_order`` (the filters' one-letter names) and ``step``.

    ``kept`` counts the documents remaining after the step, ``removed`` those it drops, ``redundant`` those that fail
    its filter but were dropped earlier, and ``unique_fails`` those that fail only its filter. ``shapley`` is the
    filter's removals summed over all orders. ``labels`` has ``doc_id`` and boolean columns. Each boolean column adds a
    ``<name>_lost`` count of the removed documents for which it is true in any row of ``labels``.

    Every row of ``docs`` counts as a document, including duplicate rows; see ``failure_masks`` and
    ``Repeats`` for null handling. Empty input has no parts and produces no rows.
    """
    names = list(filters)
    if not 1 <= len(names) <= MAX_FILTERS or any(len(name) != 1 for name in names):
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters with one-letter names, not {names}."
        )
    masks = failure_masks(docs, filters, part_col)
    label_cols = [] if labels is None else labels.drop("doc_id").columns
    flag_cols = [f"mark_{i}" for i in range(len(label_cols))]
    if label_cols:
        doc_labels = (
            labels.groupBy("doc_id")
            .agg(*map(F.bool_or, label_cols))
            .toDF("doc_id", *flag_cols)
        )
        masks = masks.join(doc_labels.hint("merge"), "doc_id", "left")
    mask_counts = masks.groupBy("part", "mask").agg(
        F.array(F.count("*"), *map(F.count_if, flag_cols)).alias("counts")
    )

    metric_cols = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *[f"{name}_lost" for name in label_cols],
        "shapley",
    ]
    schema = StructType.fromDDL(
        "part string, filter_order string, step int, "
        + " long, ".join(metric_cols)
        + " long"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_report(group: pa.Table) -> pa.Table:
        counts_by_mask = dict(
            zip(group["mask"].to_pylist(), map(tuple, group["counts"].to_pylist()))
        )
        steps = list(steps_of_all_orders(names, counts_by_mask))
        return pa.table(
            [pa.repeat(group["part"][0], len(steps)), *zip(*steps)], schema=arrow_schema
        )

    return mask_counts.groupBy("part").applyInArrow(build_report, schema)


def steps_of_all_orders(
    names: Sequence[str], counts_by_mask: Mapping[int, Counts]
) -> Iterator[tuple]:
    """Yield the report rows for one part, given each mask's total and per-label document counts."""
    diagram = DecisionDiagram(len(names), counts_by_mask)
    paths = {order: list(diagram.all_pass_path()) for order in diagram.all_orders()}
    total_fails = {
        filter_id: removed[0] for (filter_id, _, removed), *_ in paths.values()
    }
    unique_fails = [
        diagram.counts_of(1 << filter_id)[0] for filter_id in range(len(names))
    ]
    shapley = Counter()
    for path in paths.values():
        shapley.update({filter_id: removed[0] for filter_id, _, removed in path})
    for order, path in paths.items():
        filter_order = "".join(names[filter_id] for filter_id in order)
        for step, (filter_id, (kept, *_), (removed, *lost)) in enumerate(path, 1):
            yield filter_order, step, kept, removed, total_fails[
                filter_id
            ] - removed, unique_fails[filter_id], *lost, shapley[filter_id]
