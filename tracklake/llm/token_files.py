"""Store a tokenised corpus as flat binary files that a training loop can memory-map.

The corpus is a single sequence of token ids, split into *shards* at document boundaries. Each shard consists of three
headerless little-endian files:

    NAME.tokens    token ids: uint16 if all ids fit, otherwise uint32
    NAME.offsets   uint64: each document's start offset in NAME.tokens, followed by the last one's end offset
    NAME.docs      int64: document ids, with the minimum int64 as the null sentinel

The Parquet table ``manifest`` lists the shards in order, each with its ``base``: the total token count of all earlier
shards. It is written last. Each task attempt writes to a unique file name, and only files listed in the manifest are
part of the corpus, so failed or retried tasks cannot corrupt it.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import accumulate, chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.arrays import RaggedArray
from tracklake.llm.batches import (
    Batches,
    map_batches,
    broadcast_per_worker,
    slices,
    sanitized_text,
)
from tracklake.llm.tokenizing import TextEncoder
from tracklake.session import MAX_GROUP_ROWS, get_parallelism, create_local_df
from tracklake.sources import files

_SHARD_SCHEMA = "shard long, name string, token_bytes long, documents long, tokens long"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, base long"
_FILE_SUFFIXES = ("tokens", "offsets", "docs")
_NULL_ID = np.iinfo(np.int64).min
_DOCUMENT_BATCH_SIZE = 1 << 13
_TOKEN_BATCH_SIZE = 1 << 21


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    encoder: TextEncoder,
    eos_id: int,
    shards: int | None = None,
) -> DataFrame:
    """Tokenise each full ``text``, append ``eos_id``, write in ascending ``doc_id`` order and return the manifest.

    ``corpus_dir`` must be accessible to PyArrow from every executor and must not already contain a manifest.
    A null or empty text yields only the EOS token. Null ids sort first, and rows with duplicate ids are all written,
    ordered by a hash of their text. Empty input produces an empty manifest. Other columns are ignored.

    Unless ``shards`` is given, the shard count scales with the corpus, which bounds both the per-task sort size and
    the cost of retrying a failed task.
    """
    spark = docs.sparkSession
    corpus_dir = files.qualify_path(spark, corpus_dir)
    if not 0 <= eos_id < 1 << 31:
        raise ValueError(
            f"The end id must lie between 0 and 2**31 - 1, not be {eos_id}."
        )
    if files.glob(spark, f"{corpus_dir}/manifest"):
        raise FileExistsError(f"{corpus_dir} already holds a corpus.")
    token_bytes = 2 if max(encoder.largest_id, eos_id) < 1 << 16 else 4
    shards = shards or max(
        get_parallelism(spark), math.ceil(docs.count() / MAX_GROUP_ROWS.of(spark))
    )
    broadcast_encoder = broadcast_per_worker(spark, encoder)

    def write_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        chunks = slices(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
        num_docs = 0
        num_tokens = 0
        file_system, path = _resolve_filesystem(corpus_dir)
        file_system.create_dir(path)
        with ExitStack() as stack:
            streams = [
                file_system.open_output_stream(f"{path}/{name}.{suffix}")
                for suffix in _FILE_SUFFIXES
            ]
            token_file, offset_file, id_file = map(stack.enter_context, streams)
            offset_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_chunk], chunks):
                token_ids = broadcast_encoder.value.encode(batch["text"]).ending_in(
                    eos_id
                )
                token_file.write(token_ids.values.astype(f"<u{token_bytes}"))
                offset_file.write((num_tokens + token_ids.offsets[1:]).astype("<u8"))
                id_file.write(
                    batch["doc_id"].fill_null(_NULL_ID).to_numpy().astype("<i8")
                )
                num_docs, num_tokens = num_docs + len(token_ids), num_tokens + len(
                    token_ids.values
                )
        row = {
            "shard": shard_id,
            "name": name,
            "token_bytes": token_bytes,
            "documents": num_docs,
            "tokens": num_tokens,
        }
        yield pa.RecordBatch.from_pylist([row])

    keyed_df = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text"
    )
    sort_keys = ["doc_id", "tie"]
    sorted_df = keyed_df.repartitionByRange(shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shard_stats = sorted(
        map_batches(
            sorted_df.select("doc_id", sanitized_text()), write_shard, _SHARD_SCHEMA
        ).collect()
    )
    base_offsets = accumulate((shard.tokens for shard in shard_stats), initial=0)
    manifest = create_local_df(
        spark,
        [(*shard, base) for shard, base in zip(shard_stats, base_offsets)],
        _MANIFEST_SCHEMA,
    )
    manifest.coalesce(1).write.parquet(f"{corpus_dir}/manifest")
    return manifest


def read_token_files(
    spark: SparkSession, corpus_dir: str, packed: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers. Files on a
    mounted file system are memory-mapped; other stores are accessed with range reads.
    """
    corpus_dir = files.qualify_path(spark, corpus_dir)

    def read_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            for doc_ids, token_offset, token_ids in _read_shard(corpus_dir, shard):
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, mask=doc_ids == _NULL_ID),
                        "start": shard["base"] + token_offset + token_ids.offsets[:-1],
                        "n_tokens": token_ids.sizes,
                        "ids": _as_bytes(token_ids) if packed else token_ids.to_arrow(),
                    }
                )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{corpus_dir}/manifest")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartitionById(
        get_parallelism(spark), F.col("shard").cast("int")
    ).mapInArrow(read_shards, schema)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _read_shard(
    corpus_dir: str, shard: dict
) -> Iterator[tuple[np.ndarray, int, RaggedArray]]:
    """Yield size-bounded batches of documents as (document ids, token offset within the shard, token ids)."""
    file_system, path = _resolve_filesystem(corpus_dir)
    open_file = (
        pa.memory_map
        if isinstance(file_system, LocalFileSystem)
        else file_system.open_input_file
    )

    def read_array(
        file: pa.NativeFile, dtype: str, start: int, count: int
    ) -> np.ndarray:
        itemsize = np.dtype(dtype).itemsize
        file.seek(start * itemsize)
        return np.frombuffer(file.read_buffer(count * itemsize), dtype, count)

    with ExitStack() as stack:
        file_paths = [f"{path}/{shard['name']}.{suffix}" for suffix in _FILE_SUFFIXES]
        token_file, offset_file, id_file = (
            stack.enter_context(open_file(file_path)) for file_path in file_paths
        )
        docs_read = 0
        while docs_read < shard["documents"]:
            max_docs = min(shard["documents"] - docs_read, _DOCUMENT_BATCH_SIZE)
            offsets = read_array(offset_file, "<u8", docs_read, max_docs + 1).astype(
                np.int64
            )
            start = int(offsets[0])
            num_docs = int(np.searchsorted(offsets[:-1], start + _TOKEN_BATCH_SIZE))
            token_ids = read_array(
                token_file,
                f"<u{shard['token_bytes']}",
                start,
                int(offsets[num_docs]) - start,
            )
            yield read_array(id_file, "<i8", docs_read, num_docs), start, RaggedArray(
                token_ids.astype("<i4"), offsets[: num_docs + 1] - start
            )
            docs_read += num_docs


def _as_bytes(ids: RaggedArray) -> pa.Array:
    offsets = (ids.offsets * ids.values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(ids.values)]
    )
