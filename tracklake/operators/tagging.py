"""Part-of-speech taggers.

A tagger converts a DataFrame of unique ``id`` and ``text`` into one row per token: ``id``, ``position``, ``word`` and
``tag``. Tags follow Universal Dependencies; only ``PROPN`` and ``NOUN`` are used downstream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.lists import collect_in_order
from tracklake.operators.keyed import flag_existing_keys
from tracklake.session import materialize, repartition_across_cores

Tagger = Callable[[DataFrame], DataFrame]

# English closed-class words, and the suffixes that identify an open-class word as a non-noun.
DETERMINERS = "a an the this that these those my your his her its our their some any each every no".split()
VERB_PRECEDERS = (
    "i you he she we they can could may might must shall should will would".split()
)
CLOSED_CLASSES = {
    "DET": DETERMINERS,
    "LEAD": VERB_PRECEDERS,
    "PRON": """it me him us them who whom whose which what there here all both other such more most many much
        few""".split(),
    "CONJ": "and or but nor so if as than because while when where how why then also not only very just too".split(),
    "ADP": """about above after against among around at before behind below between by during for from in into like
        near of off on onto out over since through to under until up upon with within without""".split(),
    "AUX": "am is are was were be been being has have had do does did".split(),
}
SUFFIX_PATTERNS = {
    "ADV": "ly",
    "VERB": "ed|ing",
    "ADJ": "ous|ful|less|able|ible|ive|ical",
}

_TOKEN_PATTERN = r"(?U)[\p{L}\p{M}\p{N}]++(?:['’-][\p{L}\p{M}\p{N}]++)*+|\n|\S"
SENTENCE_TERMINATORS = [".", "!", "?", "\n"]


def tokens(text: Column | str) -> Column:
    """Tokenize text into an ordered array of words, newlines and symbols."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def corpus_tagger(texts: DataFrame) -> DataFrame:
    """Tag tokens without a model, using word lists, suffix rules and corpus-wide capitalisation counts.

    A capitalised word in mid-sentence is a proper noun. A sentence-initial word is ambiguous, so it is a proper noun
    only if the corpus has it capitalised in mid-sentence more often than in lowercase.
    """
    tokenized = repartition_across_cores(texts, "id").select(
        "id", tokens("text").alias("word")
    )
    with_previous = F.arrays_zip(
        "word", F.concat(F.lit(["."]), "word").alias("previous")
    )
    word = F.col("word")
    lower_word = F.col("lowered")
    previous_word = F.lower("previous")
    tokens_df = materialize(
        tokenized.select("id", F.posexplode(with_previous).alias("position", "token"))
        .select("id", "position", "token.*", F.lower("token.word").alias("lowered"))
        .dropna(subset="word")
    )
    is_capitalised = word.rlike(r"\A\p{Lu}")
    is_initial = F.col("previous").isin(SENTENCE_TERMINATORS)
    case_stats = tokens_df.groupBy("lowered").agg(
        (F.count_if(is_capitalised & ~is_initial) > F.count_if(~is_capitalised)).alias(
            "is_name"
        )
    )
    tag = (
        F.when(~word.rlike(r"\A\p{L}"), "X")
        .when(
            lower_word.isin(
                [word for words in CLOSED_CLASSES.values() for word in words]
            ),
            "X",
        )
        .when(is_capitalised & (~is_initial | F.col("known_name")), "PROPN")
        .when(previous_word.isin(VERB_PRECEDERS), "VERB")
        .when(previous_word.isin(DETERMINERS) & lower_word.endswith("ing"), "NOUN")
    )
    for pos_tag, suffixes in SUFFIX_PATTERNS.items():
        tag = tag.when(lower_word.rlike(rf"...(?:{suffixes})\z"), pos_tag)
    flagged = flag_existing_keys(
        tokens_df, case_stats.filter("is_name"), ["lowered"], "known_name"
    )
    return flagged.select("id", "position", "word", tag.otherwise("NOUN").alias("tag"))


def model_tagger(
    load_model: Callable[
        [], Callable[[list[str]], Iterable[Iterable[tuple[str, str]]]]
    ],
) -> Tagger:
    """Wrap a model. ``load_model`` runs once per task and returns a function from texts to their (word, tag) pairs."""

    def tag_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for batch in batches:
            tokens = [
                (text_id, position, word, tag)
                for text_id, pairs in zip(
                    batch["id"], model(batch["text"].tolist()), strict=True
                )
                for position, (word, tag) in enumerate(pairs)
            ]
            yield pd.DataFrame(tokens, columns=["id", "position", "word", "tag"])

    schema = "id bigint, position int, word string, tag string"
    return lambda texts: repartition_across_cores(texts, "id").mapInPandas(
        tag_batches, schema
    )


def names_and_nouns(tagged: DataFrame) -> DataFrame:
    """Return distinct proper-noun phrases (``names``) and lowercased ``nouns`` per ``id``, in order of appearance."""
    tag = F.col("tag")
    masked_words = collect_in_order(
        F.when(tag == "PROPN", F.col("word")).otherwise("\n"), "position"
    )
    names = F.regexp_extract_all(
        F.array_join(masked_words, " "), F.lit(r"[^\n ]++(?: [^\n ]++)*+"), 0
    )
    nouns = collect_in_order(F.lower("word"), "position", where=tag == "NOUN")
    return tagged.groupBy("id").agg(
        F.array_distinct(names).alias("names"), F.array_distinct(nouns).alias("nouns")
    )
