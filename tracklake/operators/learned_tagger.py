"""An unsupervised part-of-speech tagger.

The tagger is a hidden Markov model over sentences, initialized from the rules in ``tagging``: closed-class words have
a fixed tag, while suffixes, capitalization and the previous tag act as priors. Training then estimates the transition
and emission probabilities, so a word seen as a verb after "they" is also recognized as one where no rule applies.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.hidden_markov import (
    OBSERVATION_SCHEMA,
    HiddenMarkovModel,
    fit_hmm,
)
from tracklake.operators.neighbors.scoring import as_lists, list_lengths
from tracklake.operators.tagging import (
    CLOSED_CLASSES,
    SUFFIX_PATTERNS,
    SENTENCE_TERMINATORS,
    tokens,
)
from tracklake.session import (
    materialize,
    ship_with_tasks,
    create_local_df,
    repartition_across_cores,
)

ship_with_tasks(__name__)

# Tags allowed for words outside the closed classes, with their prior odds.
OPEN_CLASSES = {"NOUN": 6, "PROPN": 2, "VERB": 2, "ADJ": 1, "ADV": 0.1}
TAGS = [*OPEN_CLASSES, *CLOSED_CLASSES, "NUM", "PUNCT"]
# Tag transitions favored by the rules.
LIKELY_NEXT_TAGS = {"DET": ["NOUN", "ADJ"], "LEAD": ["VERB", "AUX"], "ADJ": ["NOUN"]}
# Placeholder symbols for out-of-vocabulary words, chosen by suffix or else by the type of the first character.
WORD_SHAPES = [*[f"<{tag}>" for tag in SUFFIX_PATTERNS], "<word>", "<NUM>", "<PUNCT>"]

_RULE_ODDS = 20
# Probability that a proper noun is lowercase, or that any other word is capitalized mid-sentence.
_CASE_ERROR_RATE = 1e-3
# Interpolation weight of the initial model, so that unseen events do not get zero probability.
_SMOOTHING = 1e-6
_CLOSED_CLASS_BY_WORD = {
    word: tag for tag, words in CLOSED_CLASSES.items() for word in words
}
_SMALL, _CAPITAL, _OPENING_CAPITAL = range(3)


@dataclass(frozen=True)
class LearnedTagger:
    """An HMM-based ``Tagger``. ``symbols`` labels the emission matrix rows: lowercased words and ``WORD_SHAPES``."""

    symbols: Sequence[str]
    model: HiddenMarkovModel

    def __call__(self, texts: DataFrame) -> DataFrame:
        symbols, model = self.symbols, self.model

        def tag_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            symbol_index = _index_by_name(symbols)
            for batch in batches:
                states = model.best_states(
                    *_encode_observations(batch["word"], symbol_index)
                )
                yield batch.append_column(
                    "tag",
                    as_lists(list_lengths(batch["word"]), pa.array(TAGS).take(states)),
                )

        tagged = _tokenize(texts).mapInArrow(
            tag_batches, "id bigint, word array<string>, tag array<string>"
        )
        exploded = tagged.select(
            "id", F.posexplode(F.arrays_zip("word", "tag")).alias("position", "token")
        )
        return exploded.select("id", "position", "token.*")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one probability (``chance``) per row.

        Rows with a ``symbol`` are emissions of ``tag``. The others are transitions from ``before`` to ``tag``, where a
        null ``before`` marks the start of a sentence.
        """
        transition_rows = [
            (prev_tag, tag, None, prob)
            for prev_tag, row in zip([*TAGS, None], self.model.transitions.tolist())
            for tag, prob in zip(TAGS, row)
        ]
        emission_rows = [
            (None, tag, symbol, prob)
            for symbol, row in zip(self.symbols, self.model.emissions.tolist())
            for tag, prob in zip(TAGS, row)
            if prob
        ]
        return create_local_df(
            spark,
            transition_rows + emission_rows,
            "before string, tag string, symbol string, chance double",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> LearnedTagger:
        rows = list(zip(*table.toArrow().to_pydict().values()))
        symbols = sorted({symbol for _, _, symbol, _ in rows} - {None})
        symbol_index = _index_by_name(symbols)
        state_index = _index_by_name([*TAGS, None])
        transitions = np.zeros((len(state_index), len(TAGS)))
        emissions = np.zeros((len(symbols), len(TAGS)))
        for prev_tag, tag, symbol, prob in rows:
            row = (
                transitions[state_index[prev_tag]]
                if symbol is None
                else emissions[symbol_index[symbol]]
            )
            row[state_index[tag]] = prob
        return cls(symbols, HiddenMarkovModel(transitions, emissions, _case_clues()))


def fit_tagger(
    texts: DataFrame,
    max_iterations: int = 12,
    tolerance: float = 1e-3,
    max_words: int = 100_000,
) -> tuple[LearnedTagger, list[float]]:
    """Fit a tagger on a DataFrame of ``id`` and ``text``. Return it with the log-likelihood before each iteration.

    The vocabulary includes the ``max_words`` most frequent words that occur at least twice. Out-of-vocabulary words
    are modeled by their shape.
    """
    tokenized = materialize(_tokenize(texts), as_table=True)
    word_counts = (
        tokenized.select(F.explode("word").alias("word"))
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    frequent_words = word_counts.filter(
        (F.col("count") > 1) & F.col("word").rlike(r"\A\p{L}")
    ).orderBy(F.desc("count"), "word")
    symbol_counts = dict.fromkeys(
        [*WORD_SHAPES, *_CLOSED_CLASS_BY_WORD, *SENTENCE_TERMINATORS], 1
    ) | dict(frequent_words.take(max_words))
    symbols = list(symbol_counts)
    initial_model = _build_initial_model(symbol_counts)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol_index = _index_by_name(symbols)
        for batch in batches:
            columns = [
                as_lists(list_lengths(batch["word"]), values)
                for values in _encode_observations(batch["word"], symbol_index)
            ]
            yield pa.record_batch(columns, names=["symbols", "clues", "opens"])

    model, log_likelihoods = fit_hmm(
        materialize(
            tokenized.mapInArrow(encode_batches, OBSERVATION_SCHEMA), as_table=True
        ),
        initial_model,
        max_iterations,
        tolerance,
    )
    transitions = model.transitions + _SMOOTHING * (
        initial_model.transitions - model.transitions
    )
    emissions = model.emissions + _SMOOTHING * (
        initial_model.emissions - model.emissions
    )
    return (
        LearnedTagger(
            symbols, replace(model, transitions=transitions, emissions=emissions)
        ),
        log_likelihoods,
    )


def _tokenize(texts: DataFrame) -> DataFrame:
    return repartition_across_cores(texts.dropna(subset="text"), "id").select(
        "id", tokens("text").alias("word")
    )


def _index_by_name(names: Sequence) -> dict:
    return {name: index for index, name in enumerate(names)}


def _word_shape(word: str) -> str:
    if not word[0].isalpha():
        return "<NUM>" if word[0].isalnum() else "<PUNCT>"
    return next(
        (
            f"<{tag}>"
            for tag, suffixes in SUFFIX_PATTERNS.items()
            if re.search(rf"...(?:{suffixes})\Z", word)
        ),
        "<word>",
    )


def _encode_observations(
    words: pa.Array, symbol_index: dict[str, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbol ID, capitalization feature and sentence-start flag of each token in a batch of texts."""
    encoded = words.flatten().dictionary_encode()
    lengths = list_lengths(words)
    unique_words = encoded.dictionary.to_pylist()
    codes = encoded.indices.to_numpy()
    symbol_ids = np.array(
        [
            symbol_index[word if word in symbol_index else _word_shape(word)]
            for word in map(str.lower, unique_words)
        ],
        "i4",
    )
    is_sentence_start = np.roll(
        np.array([word in SENTENCE_TERMINATORS for word in unique_words], bool)[codes],
        1,
    )
    is_sentence_start[(lengths.cumsum() - lengths)[lengths > 0]] = True
    is_capitalized = np.array([word[0].isupper() for word in unique_words], bool)[codes]
    case_features = np.where(
        is_capitalized, np.where(is_sentence_start, _OPENING_CAPITAL, _CAPITAL), _SMALL
    ).astype(np.int8)
    return symbol_ids[codes], case_features, is_sentence_start


def _case_clues() -> np.ndarray:
    capitalized_probs = np.where(
        np.array(TAGS) == "PROPN", 1 - _CASE_ERROR_RATE, _CASE_ERROR_RATE
    )
    return np.array([1 - capitalized_probs, capitalized_probs, np.ones(len(TAGS))])


def _starting_odds(symbol: str) -> list[float]:
    rule_tag = _CLOSED_CLASS_BY_WORD.get(symbol) or (
        symbol if symbol in WORD_SHAPES else _word_shape(symbol)
    ).strip("<>")
    if rule_tag in TAGS and rule_tag not in OPEN_CLASSES:
        return [tag == rule_tag for tag in TAGS]
    return [_RULE_ODDS if tag == rule_tag else OPEN_CLASSES.get(tag, 0) for tag in TAGS]


def _build_initial_model(symbol_counts: dict[str, int]) -> HiddenMarkovModel:
    odds = np.array([_starting_odds(symbol) for symbol in symbol_counts], float)
    emission_counts = (
        odds
        / odds.sum(axis=1, keepdims=True)
        * np.array(list(symbol_counts.values()))[:, None]
    )
    rule_odds = np.array(
        [
            [
                _RULE_ODDS if tag in LIKELY_NEXT_TAGS.get(prev_tag, ()) else 1
                for tag in TAGS
            ]
            for prev_tag in [*TAGS, None]
        ]
    )
    transition_weights = rule_odds * emission_counts.sum(axis=0)
    return HiddenMarkovModel(
        transition_weights / transition_weights.sum(axis=1, keepdims=True),
        emission_counts / emission_counts.sum(axis=0),
        _case_clues(),
    )
