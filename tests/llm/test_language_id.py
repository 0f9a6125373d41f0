import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    odd_rows,
    get_fold_index,
    read_sample_table,
    with_extra_columns,
    write_with_modified_holdout,
)
from tests.snapshots import dicts, tuples
from tracklake.llm import queries
from tracklake.llm.language_id import (
    OneVsOneClassifier,
    fit_language_identifier,
    fit_linear_svm,
    identify_languages,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages that use real language codes. Languages in the same family differ by only one syllable.
SYLLABLES = {
    "da": "sk ter en lig øj",
    "nb": "sk ter en lig øy",
    "sv": "sk ter en lig ök",
    "es": "la men ta os ción",
    "pt": "la men ta os ção",
    "xx": "ки но да ре му",
}


def generate_text(rng, language, num_words=30):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(0)
    rows = [
        (None, generate_text(rng, language), language)
        for language in [*SYLLABLES] * 40 + ["da"] * 500
    ]
    rows += [
        (1, None, "da"),
        (2, "123", "zz"),
        (3, "words", None),
        (4, "words", "und"),
        *[rows[0]] * 50,
    ]
    return fit_language_identifier(
        with_extra_columns(documents(spark, rows, LABELLED_SCHEMA), "draw", "bound"),
        max_examples=60,
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    result_df = queries.document_languages(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,lang_pred:string,score:double>"
    )
    rows = dicts(result_df)
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_table(sample_dir, "documents")
    }
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (get_fold_index(row["doc_id"], 4) == 2)
        and 0 <= row["score"] <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_classifies_by_family_then_distinguishes_related_languages(spark, identifier):
    assert identifier.among_families.rivals == ["germanic", "only xx", "romance"]
    assert [
        len(classifier.machines) for classifier in identifier.within_family.values()
    ] == [3, 1, 0]
    rng = random.Random(1)
    test_df = documents(
        spark,
        [(0, generate_text(rng, code).upper(), code) for code in [*SYLLABLES] * 20],
        LABELLED_SCHEMA,
    )
    assert (
        identify_languages(test_df, identifier)
        .filter("lang_pred != lang OR score < 0.5")
        .count()
        == 0
    )


def test_prediction_uses_full_text(spark, identifier):
    rng = random.Random(2)
    text = generate_text(rng, "es", 2000) + " " + generate_text(rng, "sv", 30_000)
    assert tuples(
        identify_languages(documents(spark, [(1, text)]), identifier), "lang_pred"
    ) == [("sv",)]


def test_linear_svm_minimizes_squared_hinge_loss():
    rng = np.random.default_rng(0)
    labels = np.repeat([1, -1], 100)
    features = rng.normal(size=(200, 5)) + 0.7 * labels[:, None]
    weights = fit_linear_svm(features, labels, cost=3.0)
    design_matrix = np.column_stack([features, np.ones(200)])
    hinge_loss = np.maximum(1 - labels * (design_matrix @ weights), 0)
    assert weights - 2 * 3.0 * (hinge_loss * labels) @ design_matrix == pytest.approx(
        0, abs=1e-8
    )


def test_ties_resolve_to_first_class():
    predictions, probabilities = OneVsOneClassifier(
        ["a", "b", "c"], np.zeros((3, 2))
    ).decide(np.ones((1, 1)))
    assert (predictions[0], probabilities[0]) == ("a", 0.5)


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = [*odd_rows(), (1, "\u0301²")]
    result_df = identify_languages(
        with_extra_columns(documents(spark, rows), "lang_pred", "Score"), identifier
    )
    assert_extra_columns_preserved(result_df)
    predictions = dicts(result_df)
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([(1, "ord", "sv")], ("sv", 1))]
)
def test_handles_zero_or_one_training_language(spark, rows, answer):
    model = fit_language_identifier(documents(spark, rows, LABELLED_SCHEMA))
    assert tuples(
        identify_languages(documents(spark, [(1, "word")]), model), "lang_pred", "score"
    ) == [answer]
    assert tuples(identify_languages(documents(spark, []), model)) == []


def test_held_out_labels_do_not_affect_predictions(spark, sample_dir, tmp_path):
    relabelled_dir = write_with_modified_holdout(
        spark, sample_dir, tmp_path, "documents", (4, 2), lang=F.lit("xx")
    )
    expected, actual = (
        tuples(queries.document_languages(spark, data_dir))
        for data_dir in (sample_dir, relabelled_dir)
    )
    assert expected == actual
