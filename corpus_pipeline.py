"""Corpus pipeline: language ID, boilerplate removal, near-deduplication, decontamination and SentencePiece encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
input table directory. All stages but the last return the ``documents`` columns; extra columns are passed through.
Every stage processes full texts without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.boilerplate import remove_boilerplate
from tracklake.llm.decontamination import drop_contaminated
from tracklake.llm.language_id import (
    UNDETERMINED,
    fit_language_identifier,
    identify_languages,
)
from tracklake.llm.near_duplicates import drop_near_duplicates
from tracklake.llm.queries import SENTENCEPIECE_MODEL_FILE, read_table, tokenizer_path
from tracklake.llm.sentence_pieces import SentencePieceModel, encode_pieces
from tracklake.session import materialize

log = logging.getLogger(__name__)

MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters (including null texts) or with a low-confidence language prediction.

    The model is trained on ``lang``, which is then overwritten with the prediction. This corrects null or wrong labels,
    although on a small corpus the model may learn a wrong label instead. If there are no usable training rows, a
    warning is logged and all rows containing a letter are returned unchanged. Each row is classified by its own text,
    including duplicates and rows with a null id. Existing ``score`` and ``lang_pred`` columns are preserved.
    """
    identifier = fit_language_identifier(docs)
    if not identifier.within_family:
        log.warning(
            "No document has both a letter and a lang, so languages cannot be told."
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), identifier
    )
    accepted_df = scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return accepted_df.select(
        F.col("row").withField("lang", F.col("lang_pred")).alias("row")
    ).select("row.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars`` for the documents that changed.

    Documents whose full text or body is duplicated are left intact so that the next stage keeps one copy. Documents
    with a null source or a null or empty text are also left intact. No rows are dropped, and every row counts as a
    page, including duplicates. An existing ``lines_removed`` column is preserved.
    """
    pages_df = docs.select(
        F.struct("*").dropFields("text").alias("row"), "doc_id", "text"
    )
    cleaned_df = remove_boilerplate(pages_df, F.col("row.source"))
    is_changed = F.col("lines_removed") > 0
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
    }
    return cleaned_df.select(
        *[updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns]
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the lowest id in each connected component of similar documents.

    The threshold is 80% similarity of five-word shingles. Null or empty texts and rows with a null id never match and
    are kept. Among rows that share an id, the one whose text sorts first is kept. No columns are added or replaced.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a ``benchmark`` item.

    Null and empty texts are kept, and items too short to indicate contamination are ignored; see ``LeakRule``. Each row
    is checked by its own text, including duplicates and rows with a null id. No columns are added or replaced.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``piece_ids`` and ``n_pieces``, overwriting existing columns with those names.

    Null and empty texts produce no pieces. Returns one row per input row, including duplicates and rows with a null id.
    """
    return encode_pieces(
        docs, SentencePieceModel(tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    ).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), as_table=True)
    return docs
