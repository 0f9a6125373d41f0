"""Compare operators that count, paginate and sample without materializing all matches against brute-force results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.plain.recommend import like
from tests.snapshots import tuples
from tracklake.operators import result_pages
from tracklake.operators.bitmaps import (
    Intersections,
    build_bitmaps,
    unions,
    unions_of_small_sets,
    with_slots,
)
from tracklake.operators.result_pages import MAX_TERM_BYTES, first_pages
from tracklake.operators.substrings import containing_totals, suffix_entries
from tracklake.session import create_local_df

ITEMS_SCHEMA = "id bigint, scope string, texts array<string>"


def random_text(rng, length_limit, alphabet="aab é🎸"):
    return "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))


def random_items(rng):
    """Generate items with up to three texts each. A third of the items have identical texts."""
    text_lists = [
        [
            rng.choice([None, *[random_text(rng, 12)] * 5])
            for _ in range(rng.randrange(4))
        ]
        for _ in range(300)
    ]
    return [
        (key, rng.choice("xy"), texts if key % 3 else ["abab", "ab"])
        for key, texts in enumerate(text_lists)
    ]


def test_item_is_counted_once_per_matching_term(any_spark):
    rng = random.Random(0)
    rows = [
        *random_items(rng),
        (300, "x", None),
        (301, "x", ["a" * 3000, "\x00\U0010ffff"]),
    ]
    terms = {(rng.choice("xyz"), random_text(rng, 7)) for _ in range(400)} | {
        ("x", "\U0010ffff"),
        ("x", "a" * 70),
    }
    terms_df = create_local_df(
        any_spark, [*terms, *terms, ("x", None)], "scope string, term string"
    )
    totals_df = containing_totals(
        terms_df, create_local_df(any_spark, rows, ITEMS_SCHEMA), ["scope"], F.col("id")
    )
    assert tuples(totals_df) == [
        (
            scope,
            term,
            sum(
                key
                for key, item_scope, texts in rows
                if item_scope == scope and holds(texts, term)
            ),
        )
        for scope, term in sorted(terms)
    ]


def holds(texts, pattern):
    return any(text is not None and like(text, pattern) for text in texts or [])


def test_pages_and_totals_match_brute_force(any_spark):
    rng = random.Random(1)
    long_text = "é" * MAX_TERM_BYTES
    rows = [
        *random_items(rng),
        *[(-key, "x", [f"last {key}", long_text]) for key in range(1, 90)],
    ]
    searches = {(rng.choice("xyz"), random_text(rng, 5, "aab é%_")) for _ in range(150)}
    searches |= {("x", "last"), ("x", long_text)}
    searches_df = create_local_df(any_spark, searches, "scope string, pattern string")
    pages_df = first_pages(
        searches_df, create_local_df(any_spark, rows, ITEMS_SCHEMA), [F.desc("id")], 3
    )
    expected = []
    for scope, pattern in sorted(searches):
        matches = sorted(
            (
                key
                for key, item_scope, texts in rows
                if item_scope == scope and holds(texts, pattern)
            ),
            reverse=True,
        )
        expected += [
            (scope, pattern, rank, key, len(matches))
            for rank, key in enumerate(matches[:3], 1)
        ]
    assert tuples(pages_df, "scope", "pattern", "place", "id", "total") == expected


def test_materialized_matches_do_not_grow_with_item_count(spark, monkeypatch):
    original_listed_matches = result_pages.listed_matches
    match_counts = Counter()
    entry_counts = {}
    totals = {}
    terms_df = spark.range(16).selectExpr("'' AS scope", "lower(hex(id)) AS pattern")

    def spy_listed_matches(*dfs):
        matches_df = original_listed_matches(*dfs)
        if "id" in matches_df.columns:
            match_counts[num_items] += matches_df.count()
        return matches_df

    monkeypatch.setattr(result_pages, "listed_matches", spy_listed_matches)
    for num_items in (1000, 16_000):
        items_df = spark.range(num_items).selectExpr(
            "id", "'' AS scope", "array(left(md5(string(id)), 8)) AS texts"
        )
        totals[num_items] = (
            first_pages(terms_df, items_df, ["id"], 5)
            .filter("place = 1")
            .agg(F.sum("total"))
            .first()[0]
        )
        entry_counts[num_items] = suffix_entries(
            items_df.withColumn("weight", F.lit(1)), [], 8
        ).count()
    assert (
        totals[16_000] > 15 * totals[1000]
        and entry_counts[16_000] < 16 * entry_counts[1000]
    )
    assert match_counts[16_000] <= match_counts[1000] < totals[1000] / 10


@pytest.mark.parametrize("small", [False, True])
def test_bitmap_intersection_size_indexing_and_membership_match_sets(any_spark, small):
    rng = random.Random(2)
    subsets = {
        f"piece {i}": set(rng.sample(range(200), rng.choice([1, 20, 150])))
        for i in range(9)
    }
    parts_by_set = {f"set {i}": rng.sample([*subsets, "unknown"], 3) for i in range(6)}
    sets = {
        name: set().union(*[subsets.get(part, ()) for part in parts])
        for name, parts in parts_by_set.items()
    }
    queries = {
        tuple(rng.sample([*sets, "unknown"], rng.randint(1, 3))) for _ in range(12)
    }
    expected = sorted(
        (list(names), item_id)
        for names in queries
        for item_id in range(200)
        if all(item_id in sets.get(name, ()) for name in names)
    )

    bit_positions_df = with_slots(
        any_spark.range(200).withColumn("number", F.col("id")), "number"
    )
    member_rows = [
        (name, item_id) for name, item_ids in subsets.items() for item_id in item_ids
    ]
    members_df = create_local_df(any_spark, member_rows, "name string, id bigint").join(
        bit_positions_df, "id"
    )
    links_df = create_local_df(
        any_spark,
        [(name, part) for name in parts_by_set for part in parts_by_set[name]],
        "name string, part string",
    )
    queries_df = create_local_df(
        any_spark, zip(map(list, queries)), "names array<string>"
    )
    intersections = Intersections(
        queries_df,
        (
            unions_of_small_sets(members_df, links_df)
            if small
            else unions(build_bitmaps(members_df), links_df)
        ),
    )

    all_ranks_df = intersections.sizes().withColumn(
        "member", F.explode(F.sequence(F.lit(1), "members"))
    )
    assert (
        tuples(
            intersections.members_at(all_ranks_df).join(
                bit_positions_df, ["bucket", "bit"]
            ),
            "names",
            "id",
        )
        == expected
    )
    all_items_df = queries_df.withColumn(
        "id", F.explode(F.sequence(F.lit(0), F.lit(199)))
    ).join(bit_positions_df, "id")
    assert tuples(intersections.holding(all_items_df), "names", "id") == expected
