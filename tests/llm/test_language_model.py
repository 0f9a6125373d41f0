import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    invented_words,
    odd_rows,
    get_fold_index,
    read_sample_table,
    with_extra_columns,
    tokenize_words,
)
from tests.snapshots import dicts, tuples
from tracklake.llm import queries
from tracklake.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64
from tracklake.llm.language_model import fit_language_model, score_texts
from tracklake.llm.maxent import (
    CLASS_SIZE,
    NUM_SUFFIX_HEADS,
    FEATURES,
    HEAD_FEATURES,
    NUM_HEADS,
    token_keys,
)


def tokenize_with_eos(text):
    return [*tokenize_words(text), " end"]


def build_unigram_scorer(texts):
    counts = Counter(token for text in texts for token in tokenize_with_eos(text))
    total = counts.total() + len(counts) + 1

    def score(text):
        freqs = [counts[token] for token in tokenize_with_eos(text)]
        return (
            len(freqs),
            np.count_nonzero(freqs),
            pytest.approx(math.fsum(np.log10((np.array(freqs) + 1) / total))),
        )

    return counts.total(), score


def test_baseline_is_exact_and_model_outperforms_it_on_holdout(spark, sample_dir):
    result = queries.language_model_scores(spark, sample_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double>"
    )
    rows = dicts(result)
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table(sample_dir, "documents")
    }
    train_tokens, score_unigram = build_unigram_scorer(
        text for doc_id, text in texts.items() if get_fold_index(doc_id, 7) != 2
    )
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == score_unigram(
            texts[row["doc_id"]]
        )
        assert (row["held_out"], row["train_tokens"]) == (
            get_fold_index(row["doc_id"], 7) == 2,
            train_tokens,
        )
    assert (
        np.mean(
            [0 > row["score"] > row["base_score"] for row in rows if row["held_out"]]
        )
        > 0.9
    )


@pytest.fixture(scope="module")
def bracket_model(spark):
    """Fit a model on synthetic "openN <filler> closeN" sequences, where each closing token matches the token two back."""
    rng = random.Random(0)
    fillers = invented_words(rng, 1500)

    def generate_text():
        return " ".join(
            f"open{kind} {rng.choice(fillers)} close{kind}"
            for kind in rng.choices(range(5), k=30)
        )

    return fit_language_model(
        documents(spark, [(doc_id, generate_text()) for doc_id in range(300)])
    )


def test_learns_word_order_and_skip_gram_context(spark, bracket_model):
    texts = ["open1 unseen close1", "open1 unseen close2", "close1 unseen open1"]
    (_, matched_score), (_, mismatched_score), (_, reversed_score) = tuples(
        score_texts(documents(spark, enumerate(texts)), bracket_model),
        "doc_id",
        "score",
    )
    assert (
        matched_score > mismatched_score + 0.5 and matched_score > reversed_score + 0.5
    )


@pytest.mark.parametrize("history", ["", "open3", "close1 open2 unseen"])
def test_next_token_probabilities_sum_to_one(bracket_model, history):
    maxent = bracket_model.maxent
    vocabulary = bracket_model.vocabulary.toArrow()
    symbol_by_key = dict(
        zip(
            vocabulary["word"].to_numpy().view(np.uint64).tolist(),
            vocabulary["symbol"].to_pylist(),
        )
    )
    prefix = [
        symbol_by_key.get(key, key % NUM_SUFFIX_HEADS)
        for key in token_keys(pa.array([history])).values[:-1].tolist()
    ]
    sequences = RaggedArray.from_lists(
        [
            [*prefix, symbol]
            for symbol in [*symbol_by_key.values(), *range(NUM_SUFFIX_HEADS)]
        ],
        np.int64,
    )
    probabilities = 10 ** maxent.log10_chances(sequences)[sequences.offsets[1:] - 1]
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def reference_log_probability(model, text):
    """Return the log10 probability of a text, computing each softmax explicitly from the full vocabulary counts."""
    vocabulary = {
        word % (1 << 64): (symbol, count)
        for word, count, symbol in model.vocabulary.collect()
    }
    smoothed_counts = dict.fromkeys(range(NUM_SUFFIX_HEADS), 1) | {
        symbol: count + 1 for symbol, count in vocabulary.values()
    }
    span = model.maxent.unigrams.span
    weights = model.maxent.weights.astype(float)
    bos_symbol = 1 << 40
    position = {
        symbol: symbol % NUM_HEADS * span + symbol // NUM_HEADS
        for symbol in smoothed_counts
    }

    def hash_int(value):
        return int(mix64(np.array([value], np.uint64))[0])

    def hash_context(feature_index, symbols):
        key = hash_int(feature_index + 1)
        for symbol in symbols:
            key = (key + symbol) * GOLDEN_GAMMA % (1 << 64)
            key ^= key >> 32
        return key

    history = [bos_symbol] * 3
    log_prob = 0.0
    table_size = len(weights) // 2
    for key in token_keys(pa.array([text])).values.tolist():
        symbol = vocabulary.get(key, (key % NUM_SUFFIX_HEADS,))[0]
        heads = [prev if prev == bos_symbol else prev % NUM_HEADS for prev in history]
        features = [[history[-lag] for lag in lags] for lags in FEATURES] + [
            [heads[-lag]] for (lag,) in HEAD_FEATURES
        ]
        context_hashes = [hash_context(*feature) for feature in enumerate(features)]
        width = span * CLASS_SIZE
        while width:
            node, outcome = divmod(position[symbol] // width, CLASS_SIZE)
            odds = np.zeros(CLASS_SIZE)
            for candidate, count in smoothed_counts.items():
                odds[position[candidate] // width % CLASS_SIZE] += count * (
                    position[candidate] // width // CLASS_SIZE == node
                )
            for context_hash in (
                context_hashes if width >= span else context_hashes[: len(FEATURES)]
            ):
                odds *= np.exp(
                    weights[
                        (context_hash + hash_int(node)) % table_size
                        + table_size * (width < span)
                    ]
                )
            log_prob = log_prob + math.log10(odds[outcome] / odds.sum())
            width = width // CLASS_SIZE
        history.append(symbol)
    return log_prob


def test_scores_match_reference_implementation(spark, bracket_model):
    texts = [
        "",
        "OPEN1 unseen close1 close4",
        " open2 ".join(invented_words(random.Random(0), 25)),
    ]
    scores = tuples(
        score_texts(documents(spark, enumerate(texts)), bracket_model),
        "doc_id",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(
        [reference_log_probability(bracket_model, text) for text in texts]
    )


def test_distinguishes_rare_words_with_same_suffix_as_context_and_target(any_spark):
    filler_text = " ".join(f"filler{i}" for i in range(1000))
    texts = [filler_text] * 70 + [
        f"ask{kind}ing tell{kind}ing{' ' * i}" for kind in range(2) for i in range(60)
    ]
    model = fit_language_model(documents(any_spark, enumerate(texts)))
    pairs = [
        f"ask{first}ing tell{second}ing"
        for first, second in [(0, 0), (1, 1), (0, 1), (1, 0)]
    ]
    scored_df = score_texts(documents(any_spark, enumerate(pairs)), model)
    scores = [score for _, score in tuples(scored_df, "doc_id", "score")]
    assert min(scores[:2]) > max(scores[2:]) + 0.3


def test_scores_edge_case_rows_with_broadcast_or_joined_counts(any_spark):
    rows = odd_rows()
    model = fit_language_model(documents(any_spark, rows[:-3]))
    numbered_df = documents(
        any_spark,
        [(*row, i) for i, row in enumerate(rows)],
        "doc_id long, text string, no int",
    )
    scored_df = score_texts(
        with_extra_columns(numbered_df, "Score", "word", "count", "rare"), model
    )
    assert_extra_columns_preserved(scored_df)
    _, score_unigram = build_unigram_scorer(text for _, text in rows[:-3])
    actual = tuples(scored_df, "no", "n_tokens", "n_known", "base_score", "score")
    assert [row[1:4] for row in actual] == [score_unigram(text) for _, text in rows]
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_model_fit_on_empty_corpus_can_score(spark):
    model = fit_language_model(documents(spark, []))
    assert tuples(score_texts(documents(spark, []), model)) == []
    ((_, n_tokens, n_known, base_score, score),) = tuples(
        score_texts(documents(spark, [(1, "a b")]), model)
    )
    assert (n_tokens, n_known, base_score, score) == (
        3,
        0,
        0,
        pytest.approx(-3 * math.log10(NUM_SUFFIX_HEADS)),
    )
