"""Find documents that contain exact or near-exact copies of benchmark items.

The benchmark is the query set. It is indexed in size-bounded shards, and each shard is broadcast to the tasks that
scan the corpus, so no text is shuffled. See ``edit_search`` for the embedding, LSH and exact comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.arrays import RaggedArray
from tracklake.llm.batches import (
    Batches,
    map_batches,
    broadcast_per_worker,
    slices,
    unique_column_name,
    sanitized_text,
)
from tracklake.llm.edit_search import (
    MAX_PASSAGE_WORDS,
    ExactIndex,
    PassageIndex,
    edit_budget,
    letter_counts,
    plain_words,
    walks_for_recall,
)
from tracklake.operators.keyed import stack
from tracklake.session import (
    enable_skew_join_optimization,
    prepare_lookup,
    materialize,
    materialize_with_metrics,
    create_local_df,
)

_MATCH_SCHEMA = "doc_id long, text_key long, passage long, start long, end long, edits long, short boolean"


@dataclass(frozen=True)
class LeakRule:
    """Leak detection settings. A leak is a text span within ``edit_share`` word edits per word of a benchmark passage.

    Words are case-insensitive runs of letters and digits, so punctuation and whitespace are ignored; in scripts without
    spaces, each character is a word. An item is one passage, or is split evenly if it has more than 64 words.
    Every item with at least one word is searched. An item is *short* if it has fewer than ``min_words`` words and fewer
    than ``min_characters`` letters and digits (wide characters count twice). Any text may contain "Yes" by chance, so
    short matches are reported separately and never drop a document. With ``min_characters=0``, no item is short.

    Exact matches are always found. A match with the maximum allowed edits is found with probability ``recall``.
    If the index would exceed ``index_bytes`` (about 100,000 passages), it is sharded, with one corpus scan per shard.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 8
    index_bytes: int = 256 << 20
    min_characters: int = 12

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share < 0.5 and 0 < self.recall < 1 and self.min_words >= 1
        ):
            raise ValueError(
                f"{self} needs an edit share below 0.5, a recall below 1 and at least one word."
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per leak: ``doc_id``, ``item_id``, character range [``start``, ``end``), ``edits`` and ``short``.

    Nearby occurrences of a passage count as one leak; the first with the fewest edits is reported. Null or empty texts
    on either side never match. Null ids are passed through, and duplicate input rows add no output rows. Items with
    identical words are each reported. Other columns are ignored.
    """
    matches, passages = _find_passage_matches(docs, benchmark, rule)
    return (
        matches.join(passages, "passage")
        .select("doc_id", "item_id", "start", "end", "edits", "short")
        .distinct()
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add ``contaminated``, the count of distinct ``leaked_passages``, and their ``fewest_edits`` (null if none).

    Short items count only toward ``short_matches``. Each input row produces one output row and is evaluated on its own
    text, even if ids are null or duplicated. Existing columns with these four names are replaced.
    """
    key_col = unique_column_name(docs, "_row")
    is_short = F.col("short")
    matches, _ = _find_passage_matches(docs, benchmark, rule)
    matches = matches.withColumn(key_col, _row_key(F.col("text_key")))
    passage_stats = matches.groupBy(key_col, "passage", is_short).agg(
        F.min("edits").alias("edits")
    )
    doc_stats = passage_stats.groupBy(key_col).agg(
        F.bool_or(~is_short).alias("contaminated"),
        F.count_if(~is_short).alias("leaked_passages"),
        F.min(F.when(~is_short, F.col("edits"))).alias("fewest_edits"),
        F.count_if(is_short).alias("short_matches"),
    )
    keyed_docs = docs.drop(*doc_stats.columns).withColumn(
        key_col, _row_key(F.xxhash64("text"))
    )
    defaults = {"contaminated": False, "leaked_passages": 0, "short_matches": 0}
    fill_exprs = {
        name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()
    }
    return (
        keyed_docs.join(prepare_lookup(doc_stats), key_col, "left")
        .withColumns(fill_exprs)
        .drop(key_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contaminated`` would flag, keeping all columns."""
    key_col = unique_column_name(docs, "_row")
    matches, _ = _find_passage_matches(docs, benchmark, rule)
    contaminated_keys = prepare_lookup(
        matches.filter("NOT short")
        .select(_row_key(F.col("text_key")).alias(key_col))
        .distinct()
    )
    return docs.join(
        contaminated_keys, _row_key(F.xxhash64("text")) == F.col(key_col), "left_anti"
    )


def _row_key(text_key: Column) -> Column:
    return F.array(F.zeroifnull(F.col("doc_id").cast("long")), text_key)


def _find_passage_matches(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> tuple[DataFrame, DataFrame]:
    """Return the matches for each distinct ``passage``, and the mapping from passages to their ``item_id``s."""
    spark = docs.sparkSession
    enable_skew_join_optimization(spark)
    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text())
    passages = items.mapInArrow(
        _make_passage_splitter(rule), "item_id long, words array<long>, short boolean"
    )
    passages = passages.filter(F.size("words") > 0).withColumn(
        "passage", F.xxhash64("words")
    )
    passages, metrics = materialize_with_metrics(passages, as_table=True)
    distinct_passages = passages.groupBy("passage", "words").agg(
        F.every("short").alias("short")
    )
    num_walks = walks_for_recall(rule.edit_share, rule.recall)
    num_shards = math.ceil(
        metrics["rows"] * PassageIndex.bytes_per_passage(num_walks) / rule.index_bytes
    )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_key"),
        sanitized_text(),
    )
    match_dfs = [create_local_df(spark, [], _MATCH_SCHEMA)]
    for shard_id in range(num_shards):
        shard = distinct_passages.filter(
            F.pmod("passage", F.lit(num_shards)) == shard_id
        ).toArrow()
        if len(shard):
            broadcast_indexes = broadcast_per_worker(
                spark, list(_indexes(shard, rule.edit_share, num_walks))
            )
            match_dfs.append(
                materialize(
                    map_batches(
                        texts, _make_shard_scanner(broadcast_indexes), _MATCH_SCHEMA
                    ),
                    as_table=True,
                )
            )
            broadcast_indexes.unpersist()
    return stack(match_dfs), passages.select("item_id", "passage")


def _indexes(shard: pa.Table, edit_share: float, num_walks: int) -> Iterator[tuple]:
    """Yield separate indexes for fuzzy-match and exact-match passages, each with its passage keys and short flags."""
    exact_mask = np.array(
        [edit_budget(len(words), edit_share) == 0 for words in shard["words"]]
    )
    for is_exact in np.unique(exact_mask):
        subset = shard.filter(exact_mask == is_exact)
        signed_hashes = RaggedArray.from_arrow(subset["words"].combine_chunks())
        words = RaggedArray(signed_hashes.values.view(np.uint64), signed_hashes.offsets)
        index = (
            ExactIndex(words)
            if is_exact
            else PassageIndex(words, edit_share, num_walks)
        )
        yield index, subset["passage"].to_numpy(), subset["short"].to_numpy()


def _make_passage_splitter(
    rule: LeakRule,
) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def split_into_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            items = plain_words(batch["text"]).hashes
            is_short = (items.sizes < rule.min_words) & (
                letter_counts(batch["text"]) < rule.min_characters
            )
            passage_counts = np.maximum(-(-items.sizes // MAX_PASSAGE_WORDS), 1)
            passages = [
                part.view(np.int64)
                for row, n in enumerate(passage_counts)
                for part in np.array_split(items[row], n)
            ]
            rows = np.repeat(np.arange(len(items)), passage_counts)
            words = RaggedArray.from_lists(passages, np.int64).to_arrow()
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(rows),
                    "words": words,
                    "short": is_short[rows],
                }
            )

    return split_into_passages


def _make_shard_scanner(
    broadcast_indexes: Broadcast,
) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def scan(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = plain_words(batch["text"])
            for index, passage_keys, is_short in broadcast_indexes.value:
                if not (matches := list(index.search(words.hashes))):
                    continue
                rows = [match.text for match in matches]
                passages = [match.passage for match in matches]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(rows),
                        "text_key": batch["text_key"].take(rows),
                        "passage": passage_keys[passages],
                        "start": words.starts[[match.start for match in matches]],
                        "end": words.ends[[match.end - 1 for match in matches]],
                        "edits": [match.edits for match in matches],
                        "short": is_short[passages],
                    }
                )

    return scan
