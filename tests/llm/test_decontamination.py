import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    invented_words,
    long_text,
    odd_rows,
    read_sample_table,
    with_extra_columns,
)
from tests.snapshots import dicts, tuples
from tracklake.llm import queries
from tracklake.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tracklake.llm.edit_search import (
    PassageIndex,
    find_best_match_end,
    plain_words,
    random_walks,
    walks_for_recall,
)

ITEMS_SCHEMA = "item_id long, text string"
# A synthetic ten-word benchmark question.
QUESTION = "Which große river runs past the old mill in spring?"


def reference_edit_distances(pattern, text):
    """Return the minimum edit distance of a match of ``pattern`` ending at each position in ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (1, 1), (0, 1)]
        )
        words[position : position + num_removed] = invented_words(rng, num_added)
    return words


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.casefold())) + " "

    items = [
        normalize(row["text"]) for row in read_sample_table(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_sample_table(sample_dir, "documents")
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert any(flagged for _, flagged in expected)
    assert (
        tuples(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    distances = reference_edit_distances(pattern, text)
    assert find_best_match_end(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_random_walks_resynchronize_after_insertion():
    words = np.random.default_rng(0).integers(1 << 64, size=200, dtype=np.uint64)
    edited_walk, original_walk = random_walks(words, np.array([0, 1]), 128, 200)
    assert (words[edited_walk] == words[1 + original_walk.astype(int)]).mean() > 0.75


def test_search_meets_recall_at_max_edits_without_false_positives():
    rng, rule = random.Random(0), LeakRule()
    passages = [invented_words(rng, rng.randint(8, 64)) for _ in range(600)]
    edit_rates = [rule.edit_share] * 400 + [rule.edit_share + 0.15] * 200
    texts = [
        invented_words(rng, i % 8)
        + apply_random_edits(rng, words, int(edit_rate * len(words)))
        + invented_words(rng, i % 3)
        for i, (words, edit_rate) in enumerate(zip(passages, edit_rates))
    ]
    token_hashes = [
        plain_words(pa.array(map(" ".join, corpus))).hashes
        for corpus in (passages, texts)
    ]
    index = PassageIndex(
        token_hashes[0], rule.edit_share, walks_for_recall(rule.edit_share, rule.recall)
    )
    actual = {
        (match.text, match.passage, match.edits)
        for match in index.search(token_hashes[1])
    }
    distances = [min(reference_edit_distances(*pair)) for pair in zip(passages, texts)]
    expected = {
        (i, i, edits)
        for i, edits in enumerate(distances)
        if 5 * edits <= len(passages[i])
    }
    assert actual <= expected and len(expected) < 550
    assert len(actual) >= rule.recall * len(expected)


def test_higher_recall_requires_more_walks():
    assert (
        walks_for_recall(0, 0.99)
        == 1
        < walks_for_recall(0.2, 0.8)
        < walks_for_recall(0.2, 0.999)
    )


@pytest.mark.parametrize("rule", [LeakRule(), LeakRule(index_bytes=30_000)])
def test_locates_leaks_with_single_and_multiple_shards(spark, rule):
    rng = random.Random(0)
    long_item = invented_words(rng, 150)
    items = [
        (1, QUESTION),
        (2, QUESTION),
        (3, " ".join(long_item)),
        (4, "too short"),
        (5, None),
        (6, ""),
        (1, QUESTION),
    ]
    items += [(item_id, " ".join(invented_words(rng, 12))) for item_id in range(10, 40)]
    leaks = [
        QUESTION[:-1],
        "WHICH GROSSE RIVER, runs\npast THE old mill in spring",
        "Which river runs past the new mill in spring",
        " ".join(long_item[50:100]),
    ]
    texts = [f"Süße Grüße: {leak}. Bye" for leak in leaks] + [
        "Which river runs by the new mill in spring",
        "too short",
    ]
    actual = tuples(
        find_leaks(
            documents(spark, enumerate(texts)),
            documents(spark, items, ITEMS_SCHEMA),
            rule,
        )
    )
    assert [
        (doc_id, item_id, texts[doc_id][start:end], *rest)
        for doc_id, item_id, start, end, *rest in actual
    ] == [
        *[
            (doc_id, item_id, leaks[doc_id], edits, False)
            for doc_id, edits in enumerate([0, 0, 2])
            for item_id in (1, 2)
        ],
        (3, 3, leaks[3], 0, False),
        (5, 4, "too short", 0, True),
    ]


@pytest.mark.parametrize("rule", [LeakRule(), LeakRule(index_bytes=10_000)])
def test_matches_non_empty_items_within_edit_threshold_and_flags_short_items(
    spark, rule
):
    # All items and texts in this test are synthetic.
    items = [
        "Who built the old mill in Zorn?",
        "Quasimillwright",
        QUESTION,
        "Yes",
        "?!",
        None,
        "What is 17 * 23?",
    ]
    texts = [
        "So: WHO built the old mill, in Zorn",
        "Who built the new mill in Zorn? Yes",
        "a quasimillwright, a quasimillwright",
        "quasimillwrights who built the",
        f"old mill in Zorn {QUESTION}",
        "So what is 17*23",
    ]
    docs_df = documents(spark, enumerate(texts)).coalesce(1)
    benchmark_df = documents(spark, enumerate(items), ITEMS_SCHEMA)
    assert tuples(find_leaks(docs_df, benchmark_df, rule)) == [
        (0, 0, 4, 35, 0, False),
        (1, 0, 0, 30, 1, False),
        (1, 3, 32, 35, 0, True),
        (2, 1, 2, 17, 0, False),
        (4, 2, 17, 67, 0, False),
        (5, 6, 3, 16, 0, True),
    ]


def test_short_items_drop_documents_only_when_configured(spark):
    docs_df = documents(spark, [(1, "So what is 17*23")])
    benchmark_df = documents(spark, [(1, "What is 17 * 23?")], ITEMS_SCHEMA)
    assert tuples(flag_contaminated(docs_df, benchmark_df).drop("text")) == [
        (1, False, 0, None, 1)
    ]
    assert drop_contaminated(docs_df, benchmark_df).count() == 1
    assert (
        drop_contaminated(docs_df, benchmark_df, LeakRule(min_characters=0)).count()
        == 0
    )


def test_find_leaks_meets_recall_against_brute_force_edit_distance(spark):
    rng = random.Random(1)
    vocabulary = invented_words(rng, 150)
    items = [
        rng.choices(vocabulary, k=size)
        for size in [*range(1, 16), *range(5, 8), 30, 64]
    ]
    texts = [
        rng.choices(vocabulary, k=i % 9)
        + apply_random_edits(rng, item, rng.randrange(1 + len(item) // 3))
        + ["end"] * (i % 2)
        for i, item in enumerate(items * 12)
    ]
    pairs = product(range(len(texts)), range(len(items)))
    distances = {
        (doc_id, item_id): min(reference_edit_distances(items[item_id], texts[doc_id]))
        for doc_id, item_id in pairs
    }
    expected = {
        (doc_id, item_id, edits)
        for (doc_id, item_id), edits in distances.items()
        if 5 * edits <= len(items[item_id])
    }
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = documents(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    actual = set(
        tuples(find_leaks(docs_df, benchmark_df), "doc_id", "item_id", "edits")
    )
    assert actual <= expected and len(actual) >= LeakRule().recall * len(expected)


def test_finds_items_mid_sentence_in_scripts_without_spaces(spark):
    # Synthetic questions about a river and a mill, in Chinese and Thai.
    items = [
        "春天哪条河流经那座老磨坊？",
        "แม่น้ำสายใดไหลผ่านโรงสีเก่า",
        "谁建造了磨坊",
    ]
    leaks = [items[0][:-1], "春天哪条河流经那座新磨坊", items[1], items[2]]
    texts = [f"他问{leak}然后走了" for leak in leaks] + ["他问谁拆除了磨坊"]
    actual = tuples(
        find_leaks(
            documents(spark, enumerate(texts)),
            documents(spark, enumerate(items), ITEMS_SCHEMA),
        )
    )
    assert [
        (item_id, texts[doc_id][start:end], edits)
        for doc_id, item_id, start, end, edits, _ in actual
    ] == [*zip([0, 0, 1, 2], leaks, [0, 1, 0, 0])]


def test_matches_do_not_span_document_boundaries(spark):
    docs_df = documents(spark, [(1, QUESTION[:27]), (2, QUESTION[27:])]).coalesce(1)
    assert (
        tuples(find_leaks(docs_df, documents(spark, [(1, QUESTION)], ITEMS_SCHEMA)))
        == []
    )


def test_edge_case_rows_are_flagged_independently(spark):
    contaminated_rows = [
        (None, QUESTION),
        (1101, QUESTION),
        (5, f"{long_text()} {QUESTION}"),
        *[(6, QUESTION * 500)] * 2,
    ]
    docs_df = with_extra_columns(
        documents(spark, odd_rows() + contaminated_rows),
        "contaminated",
        "_row",
        "passage",
        "text_key",
    )
    benchmark_df = with_extra_columns(
        documents(spark, [(None, QUESTION)], ITEMS_SCHEMA), "doc_id"
    )
    flagged_df = flag_contaminated(docs_df, benchmark_df)
    assert_extra_columns_preserved(flagged_df)
    rows = dicts(flagged_df)
    assert len(rows) == len(odd_rows() + contaminated_rows)
    for row in rows:
        expected = (
            (True, 1, 0)
            if (row["doc_id"], row["text"]) in contaminated_rows
            else (False, 0, None)
        )
        assert (
            row["contaminated"],
            row["leaked_passages"],
            row["fewest_edits"],
        ) == expected
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert tuples(clean_df, "doc_id", "text") == tuples(documents(spark, odd_rows()))


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, QUESTION)]), ([(1, QUESTION)], [])]
)
def test_empty_documents_or_benchmark_drops_no_rows(spark, rows, items):
    assert (
        tuples(
            drop_contaminated(
                documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
            )
        )
        == rows
    )
    flagged_df = flag_contaminated(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert tuples(flagged_df, "doc_id", "contaminated") == [
        (doc_id, False) for doc_id, _ in rows
    ]
