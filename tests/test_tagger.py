"""Test the hidden Markov model against brute-force path enumeration, and the learned tagger against labelled text."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.snapshots import tuples
from tracklake import jobs
from tracklake.operators.hidden_markov import (
    OBSERVATION_SCHEMA,
    HiddenMarkovModel,
    fit_hmm,
)
from tracklake.operators.learned_tagger import LearnedTagger, fit_tagger
from tracklake.operators.tagging import corpus_tagger
from tracklake.session import create_local_df

TEXTS_SCHEMA = "id bigint, text string"
# Vocabulary and sentence patterns for synthetic album descriptions.
WORDS_BY_TAG = {
    "NOUN": "band album guitar singer song drum chorus label string melody rally".split(),
    "VERB": "plays sings wrote made brings found recorded released".split(),
    "ADJ": "loud new dark warm famous restless".split(),
    "PROPN": "Zorn Mira Quill Velden Okapi".split(),
    "DET": ["the", "a", "this"],
    "LEAD": ["he", "she"],
    "ADP": ["in", "with", "from"],
}
SENTENCE_PATTERNS = [
    "DET NOUN VERB DET ADJ NOUN",
    "PROPN VERB DET NOUN ADP PROPN PROPN",
    "LEAD VERB ADP DET ADJ NOUN",
    "DET ADJ NOUN VERB ADP PROPN",
    "LEAD VERB DET NOUN",
]


def all_paths(model, sequence):
    for path in product(range(model.emissions.shape[1]), repeat=len(sequence)):
        transition_probs = [model.transitions[pair] for pair in pairwise([-1, *path])]
        symbols, features = zip(*sequence)
        yield math.prod(
            [
                *transition_probs,
                *model.emissions[symbols, path],
                *model.clues[features, path],
            ]
        ), path


def plain_pass(model, sequences):
    transition_counts = np.zeros_like(model.transitions)
    emission_counts = np.zeros_like(model.emissions)
    log_likelihood = 0
    for sequence in sequences:
        total_prob = sum(prob for prob, _ in all_paths(model, sequence))
        log_likelihood += math.log(total_prob)
        for prob, path in all_paths(model, sequence):
            for pair, (symbol, _) in zip(pairwise([-1, *path]), sequence):
                transition_counts[pair] += prob / total_prob
                emission_counts[symbol, pair[1]] += prob / total_prob
    return (
        HiddenMarkovModel(
            transition_counts / transition_counts.sum(axis=1)[:, None],
            emission_counts / emission_counts.sum(axis=0),
            model.clues,
        ),
        log_likelihood,
    )


def test_distributed_em_and_viterbi_match_brute_force(spark):
    rng = np.random.default_rng(0)
    initial_model = HiddenMarkovModel(
        rng.dirichlet([1] * 3, 4),
        rng.dirichlet([1] * 5, 3).T,
        rng.dirichlet([1] * 2, 3).T,
    )
    sequences = [
        rng.integers([5, 2], size=(rng.integers(1, 6), 2)).tolist() for _ in range(30)
    ]
    token_sequences = [
        [(*token, position == 0) for position, token in enumerate(sequence)]
        for sequence in sequences
    ]
    rows = [
        list(map(list, zip(*first, *second)))
        for first, second in zip(token_sequences[::2], token_sequences[1::2])
    ] + [[[], [], []]]
    fitted, log_likelihoods = fit_hmm(
        create_local_df(spark, rows, OBSERVATION_SCHEMA).repartition(3),
        initial_model,
        passes=3,
        tolerance=0,
    )

    expected = initial_model
    for log_likelihood in log_likelihoods:
        expected, expected_log_likelihood = plain_pass(expected, sequences)
        assert log_likelihood == pytest.approx(expected_log_likelihood)
    assert np.allclose(fitted.transitions, expected.transitions) and np.allclose(
        fitted.emissions, expected.emissions
    )
    states = fitted.best_states(
        *map(np.array, zip(*[token for tokens in token_sequences for token in tokens]))
    )
    assert states.tolist() == [
        state for sequence in sequences for state in max(all_paths(fitted, sequence))[1]
    ]


def tagged_texts(seed, count):
    rng, texts = random.Random(seed), []
    for _ in range(count):
        sentences = [
            [(rng.choice(WORDS_BY_TAG[tag]), tag) for tag in tags.split()]
            for tags in rng.choices(SENTENCE_PATTERNS, k=3)
        ]
        texts.append(
            [
                pair
                for (word, tag), *rest in sentences
                for pair in [(word.title(), tag), *rest, (".", "X")]
            ]
        )
    return texts


def make_texts_df(spark, texts):
    return create_local_df(
        spark,
        [
            (text_id, " ".join(word for word, _ in text))
            for text_id, text in enumerate(texts)
        ],
        TEXTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def learned(spark):
    return fit_tagger(make_texts_df(spark, tagged_texts(0, 300)))


def test_log_likelihood_is_non_decreasing(learned):
    _, log_likelihoods = learned
    assert len(log_likelihoods) > 3 and log_likelihoods == sorted(log_likelihoods)


def test_learned_tagger_outperforms_rule_based_tagger_on_held_out_texts(spark, learned):
    def to_coarse_tag(tag):
        return tag if tag in ("NOUN", "PROPN") else "other"

    def compute_accuracy(tagger):
        predictions = tuples(
            tagger(make_texts_df(spark, texts)), "id", "position", "tag"
        )
        return np.mean(
            [
                to_coarse_tag(tag) == to_coarse_tag(texts[text_id][position][1])
                for text_id, position, tag in predictions
            ]
        )

    texts = tagged_texts(1, 100)
    reloaded_tagger = LearnedTagger.from_table(learned[0].to_table(spark))
    assert (
        compute_accuracy(reloaded_tagger)
        == compute_accuracy(learned[0])
        > 0.97
        > 0.9
        > compute_accuracy(corpus_tagger)
    )


def test_tagger_handles_unknown_words_empty_texts_and_long_sentences(spark, learned):
    texts = [None, "", "She plays the zither with Xerxes, 1999 ☃", "band " * 20_000]
    predictions = tuples(
        learned[0](create_local_df(spark, enumerate(texts), TEXTS_SCHEMA)),
        "id",
        "position",
        "tag",
    )
    assert [
        tag for text_id, _, tag in predictions if text_id == 2
    ] == "LEAD VERB DET NOUN ADP PROPN PUNCT NUM PUNCT".split()
    assert len(predictions) == 9 + 20_000
