"""Two-stage language identification: predict the language family, then the language within it.

Each stage is a one-vs-one ensemble of linear support vector machines (SVMs) over hashed character n-grams. Each SVM
is trained on only its two classes, so it learns the features that distinguish closely related languages, and a text
is never scored by another family's SVMs.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import random_odd_uint64
from tracklake.llm.batches import (
    with_computed_columns,
    as_lists,
    lists_to_matrix,
    sanitized_text,
)
from tracklake.llm.texts import code_points, translate, append_newline
from tracklake.operators.ordering import top_per_group
from tracklake.session import materialize, create_local_df, repartition_across_cores

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}
_FAMILY_BY_LANGUAGE = {
    code: family
    for family, codes in LANGUAGE_FAMILIES.items()
    for code in codes.split()
}
_BUCKET_BITS = 12
# Each SVM takes 16 KB, so this caps the model size at 128 MB.
_MAX_SVMS = 8192
_FAMILY_CLASSIFIER_KEY = ""
# Maps a text on an SVM's margin boundary to a probability of 95%.
_SIGMOID_SLOPE = 3.0
_NEWTON_STEPS = 30
_WARM_START_STRIDE = 8
_OVERSAMPLING_FACTOR = 1.1
_EXTRA_SAMPLES = 20


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of classes in ``rivals``: a row of weights and a bias, scoring positive for the first class."""

    rivals: list[str]
    machines: np.ndarray

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-voted class and its minimum pairwise probability. Ties break on that probability, then name."""
        margins = profiles @ self.machines[:, :-1].T + self.machines[:, -1]
        votes = np.zeros((len(self.rivals), len(profiles)))
        min_probs = np.ones_like(votes)
        for pair, margin in zip(combinations(range(len(self.rivals)), 2), margins.T):
            for class_id, class_margin in zip(pair, (margin, -margin)):
                votes[class_id] += class_margin > 0
                min_probs[class_id] = np.minimum(
                    min_probs[class_id],
                    (1 + np.tanh(_SIGMOID_SLOPE * class_margin / 2)) / 2,
                )
        predictions = (votes + min_probs / 2).argmax(axis=0)
        return (
            np.array(self.rivals, object)[predictions],
            min_probs[predictions, np.arange(len(profiles))],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    among_families: OneVsOneClassifier
    within_family: dict[str, OneVsOneClassifier]

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        profiles, has_letter = _profiles(texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.within_family:
            families, family_probs = self.among_families.decide(profiles)
            for family in set(families[has_letter]):
                rows = np.flatnonzero(has_letter & (families == family))
                languages[rows], language_probs = self.within_family[family].decide(
                    profiles[rows]
                )
                scores[rows] = family_probs[rows] * language_probs
        return languages, scores.round(9)


def fit_language_identifier(
    docs: DataFrame,
    max_examples: int = 1000,
    cost: float = 10.0,
    families: Mapping[str, str] | None = None,
) -> LanguageIdentifier:
    """Train a language identifier on the ``text`` and ``lang`` columns. Each SVM is trained in its own task.

    Each SVM uses at most ``max_examples`` texts per class, sampled and deduplicated by text hash.
    Rows with no letters, and rows whose ``lang`` is null or ``und``, are ignored. ``families`` maps languages to
    families and replaces ``LANGUAGE_FAMILIES``. Raises ``ValueError`` if the labels require more than 8,192 SVMs.
    """
    family_by_language = _FAMILY_BY_LANGUAGE if families is None else families
    examples = _draw_examples(docs, max_examples)
    languages_by_family: dict[str, list[str]] = {}
    for (language,) in sorted(
        examples.select("lang").distinct().limit(_MAX_SVMS + 2).collect()
    ):
        languages_by_family.setdefault(
            family_by_language.get(language) or f"only {language}", []
        ).append(language)
    classifier_specs = {
        _FAMILY_CLASSIFIER_KEY: dict(sorted(languages_by_family.items()))
    }
    classifier_specs |= {
        family: {language: [language] for language in languages}
        for family, languages in languages_by_family.items()
    }
    if (
        sum(
            len(classes) * (len(classes) - 1) // 2
            for classes in classifier_specs.values()
        )
        > _MAX_SVMS
    ):
        raise ValueError(
            "Too many distinct values of lang; clean them, or group them with families."
        )

    trained_svms = _train_machines(examples, classifier_specs, max_examples, cost)

    def build_classifier(name: str) -> OneVsOneClassifier:
        svms = [
            trained_svms[name, *pair]
            for pair in combinations(classifier_specs[name], 2)
        ]
        return OneVsOneClassifier(
            list(classifier_specs[name]),
            np.array(svms, np.float32).reshape(-1, (1 << _BUCKET_BITS) + 1),
        )

    return LanguageIdentifier(
        build_classifier(_FAMILY_CLASSIFIER_KEY),
        {family: build_classifier(family) for family in languages_by_family},
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, predicted only from each row's full ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model had no training data.
    The row count is preserved, and existing columns with those two names are overwritten.
    """
    return with_computed_columns(
        docs, sanitized_text(), identifier.identify, "lang_pred string, score double"
    )


def fit_linear_svm(profiles: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Return the weights and bias that minimize the squared hinge loss, using Newton steps on the support vectors.

    Class weights are balanced, so both classes contribute equally regardless of their example counts.
    """
    gram_matrix = profiles @ profiles.T
    gram_matrix += 1
    class_fractions = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    gram_matrix[np.diag_indices(len(labels))] += class_fractions / cost
    # There are few support vectors, so warm-start from a strided sample to keep the linear systems small.
    is_support = np.arange(len(labels)) % _WARM_START_STRIDE == 0
    for _ in range(_NEWTON_STEPS):
        dual_coefs = np.zeros(len(labels), profiles.dtype)
        dual_coefs[is_support] = np.linalg.solve(
            gram_matrix[np.ix_(is_support, is_support)], labels[is_support]
        )
        weights = dual_coefs @ profiles
        bias = dual_coefs.sum()
        within_margin = labels * (profiles @ weights + bias) < 1
        if np.array_equal(within_margin, is_support):
            break
        is_support = within_margin
    return np.append(weights, bias)


def _encode_letter(character: str) -> int:
    """Encode a letter or mark as twice its lower-case code point, plus 1 for a letter. Other characters map to 0."""
    return (
        2 * ord(character.lower()[0]) + character.isalpha()
        if unicodedata.category(character)[0] in "LM"
        else 0
    )


def _profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors of the square roots of hashed 1- to 3-gram frequencies, and whether each text has a letter."""
    codepoints = code_points(append_newline(texts))
    letters = translate(codepoints.values, _encode_letter, np.uint32)
    in_word = letters > 0
    row_starts = np.repeat(
        np.arange(len(texts)) << _BUCKET_BITS, codepoints.totals(in_word)
    )
    counts = np.zeros(len(texts) << _BUCKET_BITS)
    ngram_hashes = 0
    for shift, multiplier in zip((0, 1, -1), random_odd_uint64(1, 3).astype(np.uint32)):
        ngram_hashes = (ngram_hashes + np.roll(letters, shift)[in_word]) * multiplier
        counts += np.bincount(
            row_starts + (ngram_hashes >> (32 - _BUCKET_BITS)), minlength=len(counts)
        )
    counts = counts.reshape(len(texts), -1)
    return (
        np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)),
        codepoints.totals(letters & 1) > 0,
    )


def _draw_examples(docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample slightly more than ``max_examples`` texts per language by lowest hash, and return their n-gram profiles."""
    labelled = docs.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw")
    )
    labelled = labelled.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").isNotNull()
    )
    sample_fraction = (
        _OVERSAMPLING_FACTOR * max_examples + _EXTRA_SAMPLES
    ) / F.approx_count_distinct("draw")
    # Training rejects this many languages anyway, so the limit only caps the broadcast size.
    thresholds = (
        labelled.groupBy("lang")
        .agg(((2 * sample_fraction - 1) * 2.0**63).alias("bound"))
        .limit(_MAX_SVMS + 2)
    )
    sampled = labelled.join(F.broadcast(materialize(thresholds)), "lang").filter(
        F.col("draw") <= F.col("bound")
    )

    def featurize(texts: pa.Array) -> list:
        profiles, has_letter = _profiles(texts)
        return [
            [profile.tobytes() for profile in profiles.astype(np.float16)],
            has_letter,
        ]

    features = with_computed_columns(
        sampled,
        sanitized_text(),
        featurize,
        "profile binary, usable boolean",
        drop=["text", "bound"],
    )
    return materialize(
        features.filter("usable").dropDuplicates(["lang", "draw"]), as_table=True
    )


def _train_machines(
    examples: DataFrame,
    classifier_specs: dict[str, dict[str, list[str]]],
    max_examples: int,
    cost: float,
) -> dict[tuple[str, str, str], np.ndarray]:
    """Train one SVM per classifier and class pair. ``classifier_specs`` maps each classifier's classes to languages."""
    svm_keys = [
        (name, *pair)
        for name, classes in classifier_specs.items()
        for pair in combinations(classes, 2)
    ]
    if not svm_keys:
        return {}
    assignments = [
        (language, svm_id, label)
        for svm_id, (name, *pair) in enumerate(svm_keys)
        for class_name, label in zip(pair, (1, -1))
        for language in classifier_specs[name][class_name]
    ]
    assignments = F.broadcast(
        create_local_df(
            examples.sparkSession, assignments, "lang string, duel int, sign int"
        )
    )
    candidates = examples.select("lang", "draw").join(assignments, "lang")
    sampled = top_per_group(
        candidates, ["duel", "sign"], ["draw", "lang"], max_examples
    )

    def train_svm(table: pa.Table) -> pa.Table:
        labels = table["sign"].to_numpy()
        order = np.lexsort((table["place"].to_numpy(), labels))
        profiles_fp16 = [
            np.frombuffer(table["profile"][row].as_buffer(), np.float16)
            for row in order.tolist()
        ]
        weights = fit_linear_svm(
            np.stack(profiles_fp16, dtype=np.float32), labels[order], cost
        )
        return pa.table({"duel": table["duel"][:1], "weights": as_lists(weights[None])})

    training_data = repartition_across_cores(
        examples.join(sampled, ["lang", "draw"]).select(
            "duel", "sign", "place", "profile"
        ),
        "duel",
    )
    svms = (
        training_data.groupBy("duel")
        .applyInArrow(train_svm, "duel int, weights array<float>")
        .toArrow()
    )
    return {
        svm_keys[svm_id]: row
        for svm_id, row in zip(
            svms["duel"].to_pylist(), lists_to_matrix(svms["weights"])
        )
    }
