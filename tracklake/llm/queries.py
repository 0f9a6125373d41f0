"""Queries that run each operator with production settings on full tables stored as ``<data_dir>/<table>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding). Queries that train a model select a holdout set
by a checksum of the document id and flag it in the output, so the model can be evaluated on unseen texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.boilerplate import remove_boilerplate
from tracklake.llm.clustering import cluster_vectors, quantize
from tracklake.llm.decontamination import flag_contaminated
from tracklake.llm.filter_audit import audit_filters, common_filters
from tracklake.llm.language_id import fit_language_identifier, identify_languages
from tracklake.llm.language_model import fit_and_score
from tracklake.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tracklake.llm.quality import document_statistics, fit_quality_model, score_quality
from tracklake.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from tracklake.llm.simhash import simhash_groups
from tracklake.llm.token_files import read_token_files, write_token_files
from tracklake.llm.tokenizing import TextEncoder
from tracklake.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from tracklake.llm.vector_search import build_index, nearest_neighbors
from tracklake.session import materialize, new_scratch_dir

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_ID = 2
GOOD_QUALITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
        == holdout_fold
    ).alias("held_out")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on the labels of a 4/5 split."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(5, 0), "text"
    )
    statistics = materialize(document_statistics(docs), as_table=True)
    model = fit_quality_model(
        statistics.filter("NOT held_out"), read_table(spark, data_dir, "labels")
    )
    return score_quality(statistics, model).withColumn(
        "predicted", (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on a 6/7 split and under a unigram baseline."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(7, 2), "text"
    )
    model, scored = fit_and_score(docs, learns=~F.col("held_out"))
    scored = scored.withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids and check whether they decode back to the original text."""
    model = SentencePieceModel(tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir))
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), model
    )
    round_trip = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decode_pieces(encoded, model).select(
        "doc_id", "n_pieces", "piece_ids", round_trip.alias("round_trip")
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in more than 0.1% of a source's documents, unless they form the document's body."""
    docs = read_table(spark, data_dir, "documents")
    return remove_boilerplate(docs, F.col("source")).select(
        "doc_id", "source", "text", "lines_removed"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 3/4 split."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(4, 2), "text", "lang"
    )
    identifier = fit_language_identifier(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), identifier).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to up to 20% of the item's words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str, blocklist: DataFrame) -> DataFrame:
    """Classify each page with ``URL_RULES``, falling back to a lookup of its ``url`` in ``blocklist``."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, blocklist, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find the top 20 of all embeddings by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "tokens")
    encoder = TextEncoder(tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir))
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder, EOS_ID
    )
    tokenized_docs = read_token_files(spark, output_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the 64-dimensional embeddings, quantized to steps of 1/64, with three iterations of k-means (k=16)."""
    vectors = quantize(
        read_table(spark, data_dir, "embeddings"), dimensions=64, scale=64
    )
    clustering = cluster_vectors(vectors, k=16, rounds=3)
    with_cluster_stats = clustering.assignments.join(
        F.broadcast(clustering.clusters()), "cluster"
    )
    return with_cluster_stats.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what five common filters remove in every ordering and how much of it is good or toxic."""
    label_flags = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good", "toxic = 1 AS toxic"
    )
    return audit_filters(
        read_table(spark, data_dir, "documents"),
        common_filters(F.col("text")),
        F.col("lang"),
        label_flags,
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash (three-word shingles) and its group (Hamming distance up to 3)."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
