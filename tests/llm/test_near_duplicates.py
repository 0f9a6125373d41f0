import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    invented_words,
    long_text,
    odd_rows,
    run_corpus_sql,
    with_extra_columns,
    tokenize_words,
)
from tests.snapshots import assert_same_rows, dicts, tuples
from tracklake.llm import near_duplicates, queries
from tracklake.llm.arrays import MAX_KEY, RaggedArray
from tracklake.llm.components import connected_components
from tracklake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tracklake.llm.shingles import shingle_sets, similarity_sketches
from tracklake.session import create_local_df


def all_pairs_groups(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = tokenize_words(text)
        shingles[doc_id] = (
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            if words
            else set()
        )
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in itertools.combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    )


def tangled_corpus():
    """Build rows with exact duplicates, near-threshold variants, a chain of overlapping windows, and texts sharing only a passage."""
    rng = random.Random(0)
    base = invented_words(rng, 120)
    chain_words = invented_words(rng, 400)
    passage = invented_words(rng, 60)

    def make_variant(num_edits):
        edit_positions = set(rng.sample(range(len(base)), num_edits))
        return [
            invented_words(rng, 1)[0] if i in edit_positions else word
            for i, word in enumerate(base)
        ]

    texts = [make_variant(rng.randrange(6)) for _ in range(60)] + [
        chain_words[i : i + 100] for i in range(0, 300, 10)
    ]
    texts += [
        passage + invented_words(rng, rng.randrange(4, 30)) for _ in range(40)
    ] + [["a", "b"], ["A", "B"], ["a"]]
    rng.shuffle(texts)
    return [(3 * i - 50, " ".join(words)) for i, words in enumerate(texts)]


def test_sample_groups_match_reference_sql(spark, sample_dir):
    result = queries.duplicate_groups(spark, sample_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert_same_rows(dicts(result), run_corpus_sql(sample_dir, "duplicate_groups"))


def test_groups_match_brute_force_with_single_or_multiple_tiles(any_spark):
    rows = tangled_corpus()
    assert tuples(
        near_duplicate_groups(documents(any_spark, rows))
    ) == all_pairs_groups(rows, 5)


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d"), (2, "a b c d e"), (3, "p q r"), (4, "p q r s")]
    groups_df = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(shingle_words=1)
    )
    assert tuples(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


@pytest.mark.parametrize(
    ("own_words", "bare_passage", "groups"),
    [(20, [], 200), (10, [], 200), (10, [200], 1)],
)
def test_shared_passage_avoids_all_pairs_comparison(
    strained_spark, monkeypatch, own_words, bare_passage, groups
):
    monkeypatch.delattr(near_duplicates, "_seats_across_blocks")
    rng = random.Random(1)
    passage = invented_words(rng, 60)
    rows = [
        (doc_id, " ".join(passage + invented_words(rng, own_words)))
        for doc_id in range(200)
    ]
    rows += [(doc_id, " ".join(passage)) for doc_id in bare_passage]
    assert (
        near_duplicate_groups(documents(strained_spark, rows)).filter("kept").count()
        == groups
    )


def test_templated_texts_with_shared_parts_are_grouped_by_rare_shingles(
    strained_spark, monkeypatch
):
    monkeypatch.delattr(near_duplicates, "_seats_across_blocks")
    rng = random.Random(2)
    template = invented_words(rng, 80)
    parts = [invented_words(rng, rng.choice([10, 12, 14])) for _ in range(150)]
    rows = [
        (i, " ".join(parts[i - i % 2] + template + parts[i - 1 + i % 2]))
        for i in range(150)
    ]
    expected = all_pairs_groups(rows, 5)
    assert 100 < sum(kept for *_, kept in expected) < 140
    assert tuples(near_duplicate_groups(documents(strained_spark, rows))) == expected


def test_groups_match_brute_force_without_rare_shingles(strained_spark):
    rng = random.Random(3)
    words = invented_words(rng, 16)
    rows = [
        (doc_id, " ".join(rng.sample(words, rng.randint(7, 10))))
        for doc_id in range(120)
    ]
    expected = all_pairs_groups(rows, 1)
    assert 20 < sum(kept for *_, kept in expected) < 115
    assert (
        tuples(
            near_duplicate_groups(
                documents(strained_spark, rows), SimilarityConfig(shingle_words=1)
            )
        )
        == expected
    )


@pytest.mark.parametrize("elements", [5, 50, 2000])
def test_sketches_are_dense_and_estimate_jaccard_as_accurately_as_minhash(elements):
    unions = np.random.default_rng(0).integers(
        1 << 64, size=(300, elements), dtype=np.uint64
    )
    full_sketches = similarity_sketches(RaggedArray.from_lists(unions, np.uint64), 128)
    subset_sketches = similarity_sketches(
        RaggedArray.from_lists(unions[:, elements // 5 :], np.uint64), 128
    )
    jaccard_estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert (subset_sketches < MAX_KEY).all()
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert jaccard_estimates.var() <= 1.2 * 0.8 * 0.2 / 128


def test_single_shingle_sketch_is_dense_and_independent_of_batch():
    (single_sketch,) = similarity_sketches(shingle_sets(pa.array(["word"]), 5), 175)
    batch_sketches = similarity_sketches(
        shingle_sets(pa.array(["a b c d e f g", None, "Word", "z"]), 5), 175
    )
    assert (single_sketch < MAX_KEY).all() and (
        single_sketch == batch_sketches[2]
    ).all()


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(path)] + [
        (999, leaf) for leaf in range(100, 200)
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "node long, parent long")
    )
    assert tuples(components_df) == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 200), 999]
    ]


def test_drops_only_duplicates_from_edge_case_rows(spark):
    rows = [
        *odd_rows(),
        (2000, long_text() + " more"),
        (2001, None),
        (2002, ""),
        (None, "x"),
        (2003, "another"),
    ]
    deduped_df = drop_near_duplicates(
        with_extra_columns(
            documents(spark, rows), "kept", "node", "_other_id", "_place", "count"
        )
    )
    assert_extra_columns_preserved(deduped_df)
    expected = set(rows) - {
        (2000, long_text() + " more"),
        (1101, "one text"),
        (2003, "another"),
    }
    assert tuples(deduped_df, "doc_id", "text") == tuples(documents(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert tuples(drop_near_duplicates(documents(spark, []))) == []
