import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import documents, odd_rows, read_sample_table, with_extra_columns
from tests.snapshots import dicts, tuples
from tracklake.llm import queries
from tracklake.llm.token_files import read_token_files, write_token_files
from tracklake.llm.tokenizing import TextEncoder


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(queries.tokenizer_path(queries.BYTE_TOKENIZER_FILE))


def library_ids(texts, file_name=queries.BYTE_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(file_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_sample_tokens_are_contiguous_and_ordered_by_doc_id(spark, sample_dir):
    docs = sorted(
        (row["doc_id"], row["text"])
        for row in read_sample_table(sample_dir, "documents")
    )
    expected, start = [], 0
    for (doc_id, _), ids in zip(docs, library_ids(text for _, text in docs)):
        expected.append(
            (
                doc_id,
                start,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 2], "<u4").tobytes()),
            )
        )
        start += len(ids) + 1
    result = queries.token_file_checksums(spark, sample_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint>"
    )
    assert tuples(result) == expected


@pytest.mark.parametrize(
    "file_name", [queries.BYTE_TOKENIZER_FILE, "word_bpe_49k.json"]
)
def test_word_splitting_preserves_token_ids(file_name):
    rng = random.Random(0)
    parts = [
        *" \n\t'.1_aé漢\xa0\u3000\x85\x1c\0",
        "  ",
        "\r\n",
        "'s",
        "'ll",
        "the",
        " The",
        "<|endoftext|>",
    ]
    texts = [
        None,
        *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(6000)),
    ]
    text_encoder = TextEncoder(queries.tokenizer_path(file_name))
    for batch in (texts[:3000], texts[1000:], [""], [" lone"]):
        assert text_encoder.encode(
            pa.array(batch)
        ).to_arrow().to_pylist() == library_ids(batch, file_name)


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_can_be_memory_mapped_with_plain_numpy(
    spark, encoder, tmp_path, end_id, dtype
):
    output_dir = tmp_path / "a corpus 100%"
    rows = [
        (doc_id, f"text number {doc_id} " * (doc_id % 4))
        for doc_id in random.Random(0).sample(range(-50, 50), 100)
    ]
    manifest = dicts(
        write_token_files(
            documents(spark, rows), str(output_dir), encoder, end_id, shards=5
        )
    )
    stored = []
    for shard in manifest:
        assert shard["base"] == sum(len(ids) for _, ids in stored)
        tokens, offsets, doc_ids = (
            np.memmap(output_dir / f"{shard['name']}.{suffix}", file_dtype, "r")
            for suffix, file_dtype in {
                "tokens": dtype,
                "offsets": "<u8",
                "docs": "<i8",
            }.items()
        )
        stored += [
            (doc_id, tokens[start:end].tolist())
            for doc_id, start, end in zip(doc_ids, offsets, offsets[1:])
        ]
    sorted_doc_ids, texts = zip(*sorted(rows))
    assert len(manifest) == 5
    assert stored == [
        (doc_id, [*ids, end_id])
        for doc_id, ids in zip(sorted_doc_ids, library_ids(texts))
    ]


def test_shard_count_scales_with_corpus_size(strained_spark, encoder, tmp_path):
    docs_df = documents(
        strained_spark, [(doc_id, f"text {doc_id}") for doc_id in range(36)]
    )
    manifest_df = write_token_files(docs_df, str(tmp_path), encoder, 2)
    assert tuples(manifest_df, "documents") == [(3,)] * 12
    stored_df = read_token_files(strained_spark, str(tmp_path))
    assert tuples(stored_df, "doc_id", "start") == [
        (doc_id, 3 * doc_id) for doc_id in range(36)
    ]


def test_edge_case_rows_round_trip_and_orphaned_task_files_are_ignored(
    spark, encoder, tmp_path
):
    rows = odd_rows()
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"\x01")
    write_token_files(
        with_extra_columns(documents(spark, rows), "tie", "ids"),
        str(tmp_path),
        encoder,
        2,
    )
    stored = tuples(
        read_token_files(spark, str(tmp_path)), "start", "n_tokens", "doc_id", "ids"
    )
    assert [row[2] for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in rows[:-1]),
    ]
    assert [row[0] for row in stored] == np.cumsum(
        [0, *(row[1] for row in stored[:-1])]
    ).tolist()
    expected = {
        (doc_id, (*ids, 2))
        for (doc_id, _), ids in zip(rows, library_ids(text for _, text in rows))
    }
    assert {(doc_id, tuple(ids)) for *_, doc_id, ids in stored} == expected


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, encoder, tmp_path):
    assert (
        tuples(write_token_files(documents(spark, []), str(tmp_path), encoder, 2)) == []
    )
    assert tuples(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "a")]), str(tmp_path), encoder, 2)
