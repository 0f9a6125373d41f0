"""Train a hashed maximum-entropy language model on a corpus, and score texts with it.

Texts are split on ASCII whitespace, with A-Z lowercased and one EOS token appended; null texts are treated as empty.
Words are identified by 64-bit keys. The vocabulary table grows with the corpus, so only a size-bounded subset of the
most frequent words is broadcast. The remaining words are mapped to their symbols with a shuffle join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.arrays import RaggedArray, SortedKeys, sizes_to_offsets
from tracklake.llm.batches import (
    SLICE_BYTES,
    Batches,
    with_computed_columns,
    map_batches,
    broadcast_per_worker,
    slices,
    sum_over_partitions,
    sanitized_text,
)
from tracklake.llm.maxent import (
    CLASS_SIZE,
    NUM_SUFFIX_HEADS,
    NUM_HEADS,
    NUM_DEDICATED_HEADS,
    MaxentModel,
    Unigrams,
    token_keys,
)
from tracklake.session import (
    MAX_BROADCAST_BYTES,
    enable_skew_join_optimization,
    materialize,
    create_local_df,
)

_BYTES_PER_COMMON_WORD = 48
# Each task returns a full weight matrix, so its input should be about ten times that size. Tasks get less input if
# cores would otherwise be idle, with a lower bound so that averaging does not dilute their updates.
_TOKENS_PER_TASK = 1 << 24
_MIN_TOKENS_PER_TASK = 1 << 20
_SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model and its ``vocabulary``, which has the columns ``word``, ``count`` and ``symbol``.

    ``common_count`` is the minimum count for a word to be broadcast.
    """

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    common_count: int
    maxent: MaxentModel


def fit_language_model(
    docs: DataFrame, steps: int = 3, table_bits: int = 15
) -> LanguageModel:
    """Train on the ``text`` column of ``docs``. Duplicate rows count each time; empty input gives a uniform model.

    Texts are hash-partitioned across ``steps`` training steps. In each step, every partition runs gradient ascent from
    the current weights, and the updates are averaged, weighted by how often each partition used a weight row
    (iterative parameter mixing). The weights therefore depend slightly on the partitioning; the counts do not.
    """
    return _fit(docs.select("text", F.lit(True).alias("learns")), steps, table_bits)[0]


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``docs`` with ``text`` replaced by these columns, overwriting any with the same names:

    - ``n_tokens``: the number of tokens.
    - ``n_known``: the number of tokens seen in training.
    - ``base_score``: the log10 probability of the whole text under the add-one unigram model.
    - ``score``: the log10 probability of the whole text under the full model.

    Out-of-vocabulary words are scored as unknown-word tokens. Each input row produces one output row, regardless of
    its id. A null or empty text consists of only the EOS token.
    """
    return _scored(
        _with_symbols(
            _with_positional_names(docs), model.vocabulary, model.common_count
        ),
        model,
        docs,
    )


def fit_and_score(
    docs: DataFrame, learns: Column, steps: int = 3, table_bits: int = 15
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where ``learns`` is true and score all rows, encoding the texts only once.

    Equivalent to ``fit_language_model`` followed by ``score_texts``.
    """
    model, encoded = _fit(
        _with_positional_names(docs, learns.alias("learns")), steps, table_bits
    )
    return model, _scored(encoded, model, docs)


def _with_positional_names(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Alias passthrough columns by position to avoid name collisions, and append ``text`` and ``extra_cols``."""
    passthrough_cols = [
        _quoted_col(name).alias(f"other_{i}")
        for i, name in enumerate(docs.drop("text", *_SCORE_COLUMNS).columns)
    ]
    return docs.select(*passthrough_cols, "text", *extra_cols)


def _fit(
    docs: DataFrame, steps: int, table_bits: int
) -> tuple[LanguageModel, DataFrame]:
    """Return the model trained on rows where ``learns`` is true, and all rows encoded by ``_with_symbols``."""
    partial_counts = map_batches(
        docs.filter("learns").select(sanitized_text()),
        _count_words,
        "word long, count long",
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), as_table=True
    )
    vocabulary = materialize(_assign_symbols(word_counts), as_table=True)
    # Safe to collect: the number of distinct counts grows only with the square root of the token count.
    heads, counts, num_words = _columns(
        vocabulary.groupBy(F.col("symbol") % NUM_HEADS, "count").agg(F.count("*"))
    )
    order = np.argsort(-counts)
    num_tokens = int((counts * num_words).sum())
    exceeds_limit = num_words[
        order
    ].cumsum() * _BYTES_PER_COMMON_WORD > MAX_BROADCAST_BYTES.of(docs.sparkSession)
    common_count = int(counts[order][exceeds_limit].max(initial=0)) + 1

    docs_with_step = docs.withColumn(
        "step",
        F.when(F.col("learns"), F.pmod(F.xxhash64("text"), F.lit(max(steps, 1)))),
    )
    encoded = materialize(
        _with_symbols(docs_with_step.drop("learns"), vocabulary, common_count),
        as_table=True,
    )
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    tokens_per_step = num_tokens // max(steps, 1)
    num_tasks = max(
        tokens_per_step // _TOKENS_PER_TASK,
        min(num_cores, tokens_per_step // _MIN_TOKENS_PER_TASK),
        1,
    )
    maxent = MaxentModel.untrained(
        Unigrams.of_runs(heads, counts, num_words), table_bits
    )
    for step in range(steps):
        maxent = _train_step(
            encoded.filter(F.col("step") == step).select("sent", "joined"),
            maxent,
            num_tasks,
        )
    return LanguageModel(
        vocabulary, num_tokens, int(num_words.sum()), common_count, maxent
    ), encoded.drop("step")


def _scored(encoded: DataFrame, model: LanguageModel, docs: DataFrame) -> DataFrame:
    broadcast_model = broadcast_per_worker(docs.sparkSession, model.maxent)
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)

    def score_batch(tokens: pa.Array) -> list:
        maxent = broadcast_model.value.working_copy()
        symbols = _symbols(*tokens.flatten())
        smoothed_counts = maxent.unigrams.mass(symbols.values)
        log_probs = np.log10(smoothed_counts) - log_total, maxent.log10_chances(symbols)
        return [
            symbols.sizes,
            symbols.totals(smoothed_counts > 1),
            *[np.add.reduceat(x, symbols.offsets[:-1]) for x in log_probs],
        ]

    added_schema = "n_tokens long, n_known long, base_score double, score double"
    scored = with_computed_columns(
        encoded,
        F.struct("sent", "joined"),
        score_batch,
        added_schema,
        drop=["sent", "joined"],
    )
    return scored.toDF(*docs.drop("text", *_SCORE_COLUMNS).columns, *_SCORE_COLUMNS)


def _assign_symbols(counts: DataFrame) -> DataFrame:
    """Assign each word a unique ``symbol``, using the layout described in ``maxent``."""
    rank_order = [F.desc("count"), "word"]
    top_words = [
        (row["word"], NUM_SUFFIX_HEADS + rank)
        for rank, row in enumerate(
            counts.orderBy(*rank_order).take(NUM_DEDICATED_HEADS)
        )
    ]
    heads = F.broadcast(
        create_local_df(counts.sparkSession, top_words, "word long, head long")
    )
    with_heads = counts.join(heads, "word", "left").withColumn(
        "head", F.coalesce("head", F.pmod("word", F.lit(NUM_SUFFIX_HEADS)))
    )
    # Salt the (head, count) window key so that a common suffix does not skew the ranking onto one task.
    salted = with_heads.withColumn("part", F.shiftright("word", 58))
    partition_cols = ["head", "count", "part"]
    running_total = F.sum("words").over(
        Window.partitionBy("head").orderBy(F.desc("count"), "part")
    )
    sizes = salted.groupBy(*partition_cols).agg(F.count("*").alias("words"))
    offsets = sizes.select(
        *partition_cols, (running_total - F.col("words")).alias("before")
    )
    rank = F.col("before") + F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("word")
    )
    symbol = F.when(F.col("head") < NUM_SUFFIX_HEADS, rank * NUM_HEADS).otherwise(
        0
    ) + F.col("head")
    return salted.join(offsets.hint("shuffle_hash"), partition_cols).select(
        "word", "count", symbol.alias("symbol")
    )


def _with_symbols(
    docs: DataFrame, vocabulary: DataFrame, common_count: int
) -> DataFrame:
    """Replace ``text`` with its symbols: ``sent`` from the broadcast lookup and ``joined`` from the shuffle join.

    Use ``_symbols`` to combine the two columns.
    """
    enable_skew_join_optimization(docs.sparkSession)
    is_common = (F.col("count") >= common_count) & (F.col("symbol") < 1 << 31)
    keys, symbols = _columns(vocabulary.filter(is_common).select("word", "symbol"))
    order = np.argsort(keys.view(np.uint64))
    broadcast_vocab = broadcast_per_worker(
        docs.sparkSession,
        (SortedKeys(keys.view(np.uint64)[order]), np.append(symbols[order], -1)),
    )

    def encode_batch(texts: pa.Array) -> list:
        (key_index, common_symbols), tokens = broadcast_vocab.value, token_keys(texts)
        indices = key_index.find(tokens.values)
        buffers = [
            None,
            *map(
                pa.py_buffer,
                [
                    4 * tokens.offsets.astype(np.int32),
                    common_symbols[indices].astype("<i4"),
                ],
            ),
        ]
        rare_words = RaggedArray(tokens.values.view(np.int64), tokens.offsets).keep(
            indices < 0
        )
        return [
            pa.Array.from_buffers(pa.binary(), len(tokens), buffers),
            rare_words.to_arrow(),
        ]

    added_schema = "sent binary, rare array<long>"
    encoded = with_computed_columns(
        docs, sanitized_text(), encode_batch, added_schema, drop=["text"]
    ).withColumn("row", F.monotonically_increasing_id())
    encoded = materialize(encoded, as_table=True)
    symbol = F.coalesce("symbol", F.pmod("word", F.lit(NUM_SUFFIX_HEADS))).alias(
        "symbol"
    )
    rare_symbols = (
        encoded.select("row", F.posexplode("rare").alias("at", "word"))
        .join(vocabulary.filter(~is_common).hint("shuffle_hash"), "word", "left")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("at", symbol)))["symbol"].alias(
                "joined"
            )
        )
    )
    return encoded.join(rare_symbols.hint("shuffle_hash"), "row", "left").select(
        *docs.drop("text").columns, "sent", "joined"
    )


def _symbols(common_symbols: pa.Array, rare_symbols: pa.Array) -> RaggedArray:
    """Unpack the int32 ``common_symbols`` and fill their negative placeholders with ``rare_symbols``."""
    packed_rows = common_symbols.to_pylist()
    symbols = np.frombuffer(b"".join(packed_rows), "<i4").astype(np.int64)
    symbols[symbols < 0] = RaggedArray.from_arrow(rare_symbols).values
    return RaggedArray(
        symbols, sizes_to_offsets([len(row) // 4 for row in packed_rows])
    )


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _columns(small_df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in small_df.toArrow().columns]


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 4 * SLICE_BYTES):
        words, counts = np.unique(token_keys(batch["text"]).values, return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _train_step(encoded: DataFrame, maxent: MaxentModel, num_tasks: int) -> MaxentModel:
    def compute_weighted_deltas(batches: Batches) -> np.ndarray:
        local_model = maxent.working_copy()
        for batch in slices(batches):
            local_model.learn(_symbols(*batch.columns))
        update_counts = (local_model.uses - maxent.uses).astype(np.float32)[:, None]
        return np.hstack(
            [(local_model.weights - maxent.weights) * update_counts, update_counts]
        )

    zero = np.zeros((len(maxent.uses), CLASS_SIZE + 1), np.float32)
    sums = sum_over_partitions(
        encoded.coalesce(num_tasks), compute_weighted_deltas, zero, num_tasks
    )
    deltas, update_counts = sums[:, :-1], sums[:, -1]
    return replace(
        maxent,
        weights=maxent.weights + deltas / np.maximum(update_counts, 1)[:, None],
        uses=maxent.uses + update_counts,
    )
