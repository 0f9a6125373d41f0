import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    invented_words,
    odd_rows,
    run_corpus_sql,
    with_extra_columns,
)
from tests.snapshots import assert_same_rows, dicts, tuples
from tracklake.llm import queries
from tracklake.llm.decision_diagram import DecisionDiagram
from tracklake.llm.filter_audit import Repeats, audit_filters

LANGUAGES_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def failed_filters(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    conditions = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in rows
        ),
    }
    return {name for name, fails in conditions.items() if fails}


def reference_filter_audit(rows, labels):
    positive_ids = [
        {row[0] for row in labels if row[index] == 1} - {None} for index in (1, 2)
    ]
    evaluated = [
        (lang or "", doc_id, failed_filters(doc_id, text or "", rows))
        for doc_id, text, lang in rows
    ]
    steps, shapley = [], Counter()
    for group in {group for group, _, _ in evaluated}:
        group_rows = [
            (doc_id, failed)
            for row_group, doc_id, failed in evaluated
            if row_group == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = group_rows, []
            for step, name in enumerate(order, 1):
                removed, remaining = [row for row in remaining if name in row[1]], [
                    row for row in remaining if name not in row[1]
                ]
                redundant = sum(name in row[1] for row in already_removed)
                unique_fails = sum(row[1] == {name} for row in group_rows)
                lost_counts = [
                    sum(doc_id in doc_ids for doc_id, _ in removed)
                    for doc_ids in positive_ids
                ]
                steps.append(
                    (
                        group,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique_fails,
                        *lost_counts,
                    )
                )
                shapley[group, name] += len(removed)
                already_removed += removed
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def run_filter_audit(spark, data_dir, rows, labels):
    docs_df = with_extra_columns(
        documents(spark, rows, LANGUAGES_SCHEMA),
        "part",
        "mask",
        "original",
        "digest_4",
        "good",
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    with_extra_columns(
        documents(spark, labels, LABELS_SCHEMA), "mask", "text"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return tuples(queries.filter_interactions(spark, str(data_dir)))


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = queries.filter_interactions(spark, sample_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == (
        "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
        "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
    )
    assert_same_rows(
        dicts(result_df), run_corpus_sql(sample_dir, "filter_interactions")
    )


def test_edge_cases_and_threshold_boundaries_match_sequential_filtering(
    spark, tmp_path
):
    rng = random.Random(0)
    words = sorted(set(invented_words(rng, 300)))
    boundary_cases = [
        words[:99],
        words[:100],
        words[:80] + words[:20],
        words[:79] + words[:21],
        [*words, "a|b"],
    ]
    boundary_cases += [
        words[:50] + [word.title() for word in words[:50]],
        ["A" + "é" * 9],
        ["A" + "\U0001f9a9" * 8],
    ]
    texts = [
        *enumerate(map("\x0b ".join, boundary_cases * 2)),
        *odd_rows(),
        (None, "x"),
        (5000, "no id here"),
    ]
    rows = [(doc_id, text, rng.choice(["en", "", None])) for doc_id, text in texts]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for doc_id, _ in [*texts[3:] * 2, (77, "")]
    ]
    assert run_filter_audit(spark, tmp_path, rows, labels) == reference_filter_audit(
        rows, labels
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_filter_audit(spark, tmp_path, [], []) == []


def test_audits_custom_filters_and_treats_null_as_passing(spark):
    docs_df = documents(
        spark, [(1, "a"), (2, "A"), (3, "long"), (4, "LONG"), (5, None)]
    )
    filters = {"l": F.length("text") > 1, "r": Repeats(F.lower("text"))}
    assert tuples(audit_filters(docs_df, filters, F.lit("all")).drop("part")) == [
        ("lr", 1, 3, 2, 0, 1, 3),
        ("lr", 2, 2, 1, 1, 1, 3),
        ("rl", 1, 3, 2, 0, 1, 3),
        ("rl", 2, 2, 1, 1, 1, 3),
    ]
    with pytest.raises(ValueError, match="one-letter"):
        audit_filters(docs_df, {"long": filters["l"]}, F.lit("all"))


def collect_reachable_nodes(node):
    return (
        {node}
        if node.variable is None
        else {node}
        | collect_reachable_nodes(node.passed)
        | collect_reachable_nodes(node.failed)
    )


@settings(deadline=None, max_examples=40)
@given(st.data(), st.integers(1, 5))
def test_swaps_visit_all_variable_orders_and_keep_diagram_reduced_and_correct(
    data, num_variables
):
    counts = data.draw(
        st.dictionaries(
            st.integers(0, (1 << num_variables) - 1),
            st.tuples(st.integers(0, 2)),
            min_size=1,
        )
    )
    diagram = DecisionDiagram(num_variables, counts)
    visited_orders = []
    for order in diagram.all_orders():
        visited_orders.append(order)
        assert all(
            diagram.counts_of(mask) == counts.get(mask, (0,))
            for mask in range(1 << num_variables)
        )
        decision_nodes, get_level = [
            node
            for node in collect_reachable_nodes(diagram.root)
            if node.variable is not None
        ], [*order, None].index
        assert len(
            {(node.variable, node.passed, node.failed) for node in decision_nodes}
        ) == len(decision_nodes)
        for node in decision_nodes:
            assert node.passed is not node.failed
            assert get_level(node.variable) < min(
                get_level(node.passed.variable), get_level(node.failed.variable)
            )
    assert (
        len(set(visited_orders)) == len(visited_orders) == math.factorial(num_variables)
    )
