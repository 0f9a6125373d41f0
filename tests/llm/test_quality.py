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
from tracklake.llm.quality import (
    STATISTICS,
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    isotonic_regression,
    score_quality,
)
from tracklake.session import create_local_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_classifies_holdout_documents_accurately(spark, sample_dir):
    result = queries.quality_scores(spark, sample_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = dicts(result)
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_table(sample_dir, "labels")
    }
    assert len(rows) == len(read_sample_table(sample_dir, "documents"))
    for row in rows:
        assert row["held_out"] == (get_fold_index(row["doc_id"], 5) == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for label in (0, 1):
        holdout_rows = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in holdout_rows]) >= 0.9


def test_holdout_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped_dir = write_with_modified_holdout(
        spark, sample_dir, tmp_path, "labels", (5, 0), quality=1 - F.col("quality")
    )
    expected, actual = (
        tuples(queries.quality_scores(spark, path), "doc_id", "score")
        for path in (sample_dir, flipped_dir)
    )
    assert np.allclose(expected, actual, atol=1e-6)


def test_aggregated_normal_equations_match_direct_ridge_fit(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(3, 2, (300, len(STATISTICS)))
    labels = rng.integers(2, size=300)
    rows = [(doc_id, *point) for doc_id, point in enumerate(points.tolist())]
    stats_df = create_local_df(
        spark,
        rows,
        ", ".join(["doc_id long", *[f"{name} double" for name in STATISTICS]]),
    )
    model = fit_quality_model(
        stats_df.repartition(3),
        create_local_df(spark, enumerate(labels.tolist()), LABELS_SCHEMA),
        20,
    )
    augmented_matrix = np.vstack([model.features(points), np.sqrt(0.1) * np.eye(41)])
    assert model.weights == pytest.approx(
        np.linalg.lstsq(augmented_matrix, np.append(labels, np.zeros(41)))[0], abs=1e-6
    )


def test_computes_statistics_for_short_document(spark):
    (row,) = dicts(document_statistics(documents(spark, [(1, "Go on.\nGo on.\n42 #")])))
    assert row["log_words"] == pytest.approx(np.log(7))
    assert (
        row["upper_share"],
        row["digit_share"],
        row["symbol_share"],
    ) == pytest.approx((2 / 19, 2 / 19, 1 / 19))
    assert (row["repeated_word_share"], row["repeated_pair_share"]) == pytest.approx(
        (2 / 6, 1 / 5)
    )
    assert (row["repeated_line_share"], row["finished_line_share"]) == pytest.approx(
        (1 / 3, 2 / 3)
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.uniform(-2, 2, (30, 4))
    features = FourierFeatures(
        np.zeros(4), np.ones(4), rng.normal(0, 1 / 2, (4, 20_000))
    )(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2**2))
    assert features @ features.T - 1 == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_matches_max_min_formula():
    values, weights = np.random.default_rng(0).random((2, 25))
    expected = [
        max(
            min(
                np.average(values[start:end], weights=weights[start:end])
                for end in range(i + 1, 26)
            )
            for start in range(i + 1)
        )
        for i in range(25)
    ]
    assert isotonic_regression(values, weights) == pytest.approx(expected)


def test_scores_are_calibrated_when_labels_are_not_linearly_separable(spark):
    rng = random.Random(0)
    feature_values = [rng.uniform(-2, 2) for _ in range(6000)]
    labels = [
        (doc_id, int(rng.random() < (0.85 if abs(x) < 1 else 0.2)))
        for doc_id, x in enumerate(feature_values)
    ]
    points_df = create_local_df(
        spark, enumerate(feature_values), "doc_id long, place double"
    )
    stats_df = points_df.withColumns(dict.fromkeys(STATISTICS, F.col("place")))
    models = [
        fit_quality_model(
            stats_df.repartition(n), create_local_df(spark, labels, LABELS_SCHEMA)
        )
        for n in (1, 5)
    ]
    test_points = np.outer([-1.7, -0.4, 0.3, 1.7], np.ones(len(STATISTICS)))
    assert models[0].chance(test_points) == pytest.approx(
        [0.2, 0.85, 0.85, 0.2], abs=0.07
    )
    assert models[1].weights == pytest.approx(models[0].weights, abs=1e-6)


def test_scores_all_rows_with_edge_case_documents_and_labels(spark):
    rows = odd_rows()
    labels = [
        (1000, 0),
        (1001, None),
        (1003, 1),
        (1003, 0),
        (1004, 7),
        (1008, 1),
        (None, 1),
        (5, 1),
    ]
    stats_df = document_statistics(
        with_extra_columns(
            documents(spark, rows), "SCORE", "log_words", "quality", "target"
        )
    )
    scored_df = score_quality(
        stats_df,
        fit_quality_model(stats_df, create_local_df(spark, labels, LABELS_SCHEMA)),
    )
    assert_extra_columns_preserved(scored_df)
    scores = tuples(scored_df, "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1000] == dict(scores)[1001]


def test_model_without_labels_scores_one_half_and_handles_empty_input(spark):
    empty_df = document_statistics(documents(spark, []))
    model = fit_quality_model(empty_df, create_local_df(spark, [], LABELS_SCHEMA))
    assert tuples(score_quality(empty_df, model)) == []
    assert tuples(
        score_quality(document_statistics(documents(spark, [(1, "a")])), model)
    ) == [(1, 0.5)]
