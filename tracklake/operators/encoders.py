"""Text encoders. An encoder maps a DataFrame of unique ``id`` and ``text`` to one of ``id`` and ``embedding``."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.vectors import unit_length
from tracklake.operators.keyed import allow_skew_join
from tracklake.session import materialize, repartition_across_cores

Encoder = Callable[[DataFrame], DataFrame]

MODEL_BATCH_SIZE = 64
# Weights are summed as fixed-point integers so that vectors do not depend on summation order.
_WEIGHT_SCALE = 1_000_000


def hashed_words(size: int) -> Encoder:
    """Return a signed feature-hashing encoder with sublinear term frequency. Each text is encoded independently."""
    return lambda texts: _hash_features(_word_weights(texts), size)


def word_vectors(texts: DataFrame) -> DataFrame:
    """Return a sparse, L2-normalised TF-IDF vector for each ``id`` whose text contains words.

    ``words`` holds the vector as (element, weight) pairs. With no hash collisions, these vectors give much better
    nearest neighbours than hashed ones, but they are only comparable within a single call.
    """
    tf = materialize(_word_weights(texts).dropna(subset="word"))
    idf = tf.groupBy("word").agg(
        F.log((texts.count() + 1) / F.count("*")).alias("rarity")
    )
    entry = F.struct("word", (F.col("weight") * F.col("rarity")).alias("weight"))
    with_idf = tf.join(allow_skew_join(idf, ["word"]), "word", "left")
    vectors = with_idf.groupBy("id").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    normalized = vectors.select(
        "id",
        F.col("entries.word").alias("element"),
        unit_length("entries.weight").alias("weight"),
    )
    return normalized.select("id", F.arrays_zip("element", "weight").alias("words"))


def model_encoder(
    load_model: Callable[[], Callable[[list[str]], Sequence[Sequence[float]]]],
) -> Encoder:
    """Wrap a sentence embedding model. ``load_model`` runs once per task and returns a function from texts to vectors."""

    def encode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for batch in batches:
            for start in range(0, len(batch), MODEL_BATCH_SIZE):
                mini_batch = batch.iloc[start : start + MODEL_BATCH_SIZE]
                vectors = np.asarray(
                    model(mini_batch["text"].tolist()), dtype=np.float64
                )
                yield pd.DataFrame(
                    {"id": mini_batch["id"].to_numpy(), "embedding": list(vectors)}
                )

    return lambda texts: repartition_across_cores(texts, "id").mapInPandas(
        encode_batches, "id bigint, embedding array<double>"
    )


def _word_weights(texts: DataFrame) -> DataFrame:
    """Return the sublinear term frequency per text and word. A text with no words keeps one row with a null word."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)
    exploded = repartition_across_cores(texts, "id").select(
        "id", F.explode_outer(words).alias("word")
    )
    return exploded.groupBy("id", "word").agg((1 + F.log(F.count("*"))).alias("weight"))


def _hash_features(word_weights: DataFrame, size: int) -> DataFrame:
    word_hash = F.xxhash64("word")
    weight = F.col("weight")
    signed_weight = F.when(F.col("word").isNull(), 0).otherwise(
        (F.signum(word_hash) * weight * _WEIGHT_SCALE).cast("bigint")
    )
    slot_sums = word_weights.groupBy(
        "id", F.pmod(word_hash, F.lit(size)).cast("int").alias("slot")
    ).agg(F.sum(signed_weight).alias("sum"))
    sparse = slot_sums.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("slot", "sum"))).alias("filled")
    )
    return sparse.select(
        "id",
        _to_dense_vector(F.col("filled.slot"), unit_length("filled.sum"), size).alias(
            "embedding"
        ),
    )


def _to_dense_vector(indices: Column, values: Column, size: int) -> Column:
    """Build a dense vector with ``values`` at the ascending ``indices`` and zeros elsewhere."""
    next_indices = F.array_append(F.slice(indices, 2, size), size)
    gaps = F.zip_with(
        indices, next_indices, lambda index, next_index: next_index - index - 1
    )
    segments = F.zip_with(
        values,
        gaps,
        lambda value, gap: F.concat(F.array(value), F.array_repeat(F.lit(0.0), gap)),
    )
    return F.concat(F.array_repeat(F.lit(0.0), indices[0]), F.flatten(segments))
