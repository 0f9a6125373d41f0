"""Encode texts to SentencePiece ids and decode them back to text.

The ``sentencepiece`` library loads the model and normalises the texts; ``viterbi`` handles segmentation. The model file
is read on the driver and shipped to the executors. No shuffle is required.
"""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tracklake.functions.values import nested_literal
from tracklake.llm.arrays import RaggedArray
from tracklake.llm.batches import (
    SLICE_BYTES,
    with_computed_columns,
    broadcast_per_worker,
    sanitized_text,
)
from tracklake.llm.texts import WordEncodingCache, code_points, utf8_bytes
from tracklake.llm.viterbi import NO_PIECE, PieceTable, spell_out_unknowns

_SPACE_MARKER = "▁"
# Placeholder for a space in hex-encoded pieces. At the start of a text it is the model's dummy prefix and is stripped.
_DUMMY_PREFIX = "_"


class SentencePieceModel:
    """A unigram or BPE model, with or without byte fallback. User-defined symbols get no special treatment."""

    def __init__(self, path: str, memo_bytes: int = 6 << 20):
        self._processor = processor = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        ids = range(processor.get_piece_size())
        pieces = [""] * len(ids)
        surfaces = [b""] * len(ids)
        byte_ids = {}
        for piece_id, piece in enumerate(processor.id_to_piece(list(ids))):
            if processor.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(piece[3:5])
                byte_ids[surfaces[piece_id]] = piece_id
            elif processor.is_unknown(piece_id):
                surfaces[piece_id] = processor.decode([piece_id]).encode()
            elif not processor.is_control(piece_id):
                surfaces[piece_id] = piece.replace(_SPACE_MARKER, " ").encode()
                pieces[piece_id] = "" if processor.is_unused(piece_id) else piece
        self._table = PieceTable(
            pieces,
            processor.get_score(list(ids)),
            processor.unk_id(),
            not self._is_unigram(),
        )
        self._surfaces = RaggedArray.from_lists(
            [list(surface) for surface in surfaces], np.uint8
        )
        self._byte_ids = np.array(
            [piece_id for _, piece_id in sorted(byte_ids.items())], np.int32
        )
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE_MARKER)
        self._opens_with_added_space = np.array(
            [adds_dummy_prefix and piece.startswith(_SPACE_MARKER) for piece in pieces]
        )
        self._memo = WordEncodingCache(self._encode_words, memo_bytes)

    def _is_unigram(self) -> bool:
        """Try n-best encoding, which only unigram models support, since the library does not expose the model type."""
        try:
            return bool(self._processor.nbest_encode_as_ids("a", 2))
        except (RuntimeError, ValueError):
            return False

    def encode(self, texts: pa.Array) -> RaggedArray:
        normalised = pa.array(
            [self._processor.normalize(text or "") for text in texts.to_pylist()],
            pa.large_string(),
        )
        text_bytes = utf8_bytes(normalised)
        is_word_start = np.zeros(len(text_bytes.values), bool)
        is_word_start[text_bytes.values & 0xC0 != 0x80] = self._table.starts_word(
            code_points(normalised).values
        )
        ids = self._memo.encode(text_bytes, is_word_start)
        if len(self._byte_ids):
            return ids
        is_unknown = ids.values == self._table.unknown_id
        return ids.keep(
            ~(
                is_unknown
                & np.roll(is_unknown, 1)
                & (np.diff(ids.owners, prepend=-1) == 0)
            )
        )

    def decode(self, ids: RaggedArray) -> list[str]:
        in_vocab = (ids.values >= 0) & (ids.values < len(self._surfaces))
        valid_ids = np.where(in_vocab, ids.values, self._table.unknown_id)
        visible_ids = RaggedArray(valid_ids, ids.offsets).keep(
            (self._surfaces.sizes > 0)[valid_ids]
        )
        surfaces = self._surfaces.take(visible_ids.values)
        starts = surfaces.offsets[visible_ids.offsets[:-1]]
        ends = surfaces.offsets[visible_ids.offsets[1:]]
        non_empty = visible_ids.sizes > 0
        starts[non_empty] += self._opens_with_added_space[
            visible_ids.values[visible_ids.offsets[:-1][non_empty]]
        ]
        return [
            str(surfaces.values[start:end], "utf-8", "replace")
            for start, end in zip(starts, ends)
        ]

    def spellings(self) -> list[str]:
        """Return each id's decoded bytes as a hex string, since a single piece may not be valid UTF-8."""
        hex_pieces = [
            bytes(self._surfaces.values[start:end]).hex()
            for start, end in pairwise(self._surfaces.offsets)
        ]
        for piece_id in np.flatnonzero(self._opens_with_added_space):
            hex_pieces[piece_id] = _DUMMY_PREFIX + hex_pieces[piece_id][2:]
        return hex_pieces

    @property
    def unknown_id(self) -> int:
        return self._table.unknown_id

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        chars = code_points(words)
        ids_by_end_position = RaggedArray(self._table.segment(chars), chars.offsets)
        if len(self._byte_ids):
            ids_by_end_position = spell_out_unknowns(
                ids_by_end_position,
                utf8_bytes(words),
                self._table.unknown_id,
                self._byte_ids,
            )
        return ids_by_end_position.keep(ids_by_end_position.values != NO_PIECE)


def encode_pieces(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add ``piece_ids``, the encoding of the full ``text`` without BOS or EOS ids, and its length ``n_pieces``.

    Null or empty text produces no ids. Ties between segmentations are broken in favour of the longer last piece.
    Returns one row per input row. Existing columns with the same names are overwritten.
    """
    broadcast_model = broadcast_per_worker(docs.sparkSession, model)

    def encode_batch(texts: pa.Array) -> list:
        ids = broadcast_model.value.encode(texts)
        return [ids.to_arrow(), ids.sizes]

    return with_computed_columns(
        docs,
        sanitized_text(),
        encode_batch,
        "piece_ids array<int>, n_pieces long",
        slice_bytes=2 * SLICE_BYTES,
    )


def decode_pieces(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` column holding the original text as normalised by the model.

    SentencePiece represents spaces as U+2581, so that character decodes to a space. A null array decodes to an empty
    string, control ids are skipped, null or out-of-vocabulary ids decode as the unknown token, and invalid UTF-8 bytes
    become U+FFFD. Returns one row per input row. An existing ``decoded`` column is overwritten.
    """
    # Decoding in Python would chain a second worker to the encoder's in every task, and send each text through both.
    hex_pieces = model.spellings()
    hex_by_id = nested_literal(hex_pieces, "array<string>")
    unknown_hex = F.lit(hex_pieces[model.unknown_id])
    pieces = F.transform(
        "piece_ids",
        lambda piece_id: F.coalesce(
            F.get(hex_by_id, piece_id.try_cast("int")), unknown_hex
        ),
    )
    hex_text = F.regexp_replace(F.concat_ws("", pieces), rf"\A{_DUMMY_PREFIX}", "")
    text = F.unhex(F.replace(hex_text, F.lit(_DUMMY_PREFIX), F.lit(b" ".hex()))).cast(
        "string"
    )
    return encoded.drop("decoded").withColumn("decoded", F.make_valid_utf8(text))
