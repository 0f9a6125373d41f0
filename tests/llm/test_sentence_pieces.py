import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    odd_rows,
    read_sample_table,
    with_extra_columns,
)
from tests.snapshots import dicts, tuples
from tracklake.llm import queries
from tracklake.llm.arrays import RaggedArray
from tracklake.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from tracklake.session import create_local_df

# Appending these protobuf bytes to a model file sets its model type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(queries.tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


def encode_texts(model, texts):
    return model.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()


def glued_pieces(library, count):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, library.get_piece_size())
    ]
    return ["".join(rng.choices(pieces, k=12)) for _ in range(count)]


def test_sample_documents_match_sentencepiece_ids_and_round_trip(
    spark, sample_dir, library
):
    rows_by_id = {
        row["doc_id"]: row
        for row in queries.piece_encodings(spark, sample_dir).toArrow().to_pylist()
    }
    for doc in read_sample_table(sample_dir, "documents"):
        row, ids = rows_by_id.pop(doc["doc_id"]), library.encode(doc["text"])
        assert (row["piece_ids"], row["n_pieces"], row["round_trip"]) == (
            ids,
            len(ids),
            True,
        )
    assert not rows_by_id


def test_competing_and_tied_merges_match_sentencepiece(model, library):
    runs = [
        f"x{character * length}{suffix}"
        for character in " =a"
        for length in range(40)
        for suffix in ("", "y")
    ]
    texts = glued_pieces(library, 3000) + runs
    assert encode_texts(model, texts) == library.encode(texts)


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text(), min_size=1))
def test_arbitrary_text_matches_sentencepiece_and_round_trips(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_arrow().to_pylist() == library.encode(texts)
    assert model.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_unigram_model_selects_highest_scoring_segmentation(tmp_path, library):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        Path(queries.tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)).read_bytes()
        + UNIGRAM_MODEL_TYPE_PROTO
    )
    scores = {
        library.id_to_piece(piece_id): library.get_score(piece_id)
        for piece_id in range(259, library.get_piece_size())
    }

    @cache
    def best_score(suffix):
        prefixes = [
            suffix[:size]
            for size in range(1, len(suffix) + 1)
            if suffix[:size] in scores
        ]
        return max(
            (scores[prefix] + best_score(suffix[len(prefix) :]) for prefix in prefixes),
            default=0,
        )

    words = [
        word
        for text in glued_pieces(library, 300)
        for word in text.split()
        if word.isascii() and word.isalpha()
    ]
    segmentations = encode_texts(SentencePieceModel(str(path)), words)
    assert library.decode(segmentations) == words and segmentations != library.encode(
        words
    )
    assert [sum(library.get_score(ids)) for ids in segmentations] == [
        best_score(f"▁{word}") for word in words
    ]


def test_word_cache_eviction_does_not_change_encoding(library):
    model = SentencePieceModel(
        queries.tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE), memo_bytes=300
    )
    for text in glued_pieces(library, 10) * 2:
        assert encode_texts(model, [text]) == [library.encode(text)]


def test_edge_case_rows_round_trip(spark, model, library):
    docs_df = with_extra_columns(
        documents(spark, odd_rows()), "piece_ids", "N_PIECES", "decoded"
    )
    result = decode_pieces(encode_pieces(docs_df, model), model)
    assert_extra_columns_preserved(result)
    rows = dicts(result)
    assert len(rows) == len(odd_rows())
    for row in rows:
        assert (row["piece_ids"], row["decoded"]) == (
            library.encode(row["text"] or ""),
            row["text"] or "",
        )
    assert (
        tuples(decode_pieces(encode_pieces(documents(spark, []), model), model)) == []
    )


def test_decode_skips_control_ids_and_replaces_invalid_ids(spark, model, library):
    (word_id,) = library.encode("word")
    cases = [
        (None, ""),
        ([1, word_id, 2], "word"),
        ([word_id, None, -5, 99_999], "word" + " ⁇ " * 3),
        ([3 + 0xFF], "\ufffd"),
    ]
    decoded_df = decode_pieces(
        create_local_df(spark, cases, "piece_ids array<int>, expected string"), model
    )
    assert tuples(decoded_df, "decoded") == tuples(decoded_df, "expected")


def test_round_trip_uses_one_python_worker_per_task(spark, model, capsys):
    decode_pieces(encode_pieces(documents(spark, odd_rows()), model), model).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_spark_decode_matches_model_decode(spark, model, library):
    rng = random.Random(0)
    space_byte_id = 3 + ord(" ")
    id_pool = [
        0,
        1,
        2,
        space_byte_id,
        *library.encode(" a  é_字"),
        *rng.sample(range(259, library.get_piece_size()), 20),
    ]
    id_lists = [[], *(rng.choices(id_pool, k=rng.randrange(1, 8)) for _ in range(500))]
    decoded_df = decode_pieces(
        create_local_df(
            spark, enumerate(id_lists), "doc_id long, piece_ids array<int>"
        ),
        model,
    )
    assert tuples(decoded_df, "doc_id", "decoded") == list(
        enumerate(model.decode(RaggedArray.from_lists(id_lists, "int32")))
    )
