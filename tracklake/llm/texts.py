"""Convert batches of texts to flat arrays of bytes, code points or word hashes. Null text is treated as empty."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracklake.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    sizes_to_offsets,
    ranges,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    non_null_texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = non_null_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(non_null_texts) + 1, 8 * non_null_texts.offset
    )
    return RaggedArray(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def code_points(texts: pa.Array) -> RaggedArray:
    chars = np.frombuffer(
        str(utf8_bytes(texts).values, "utf-8").encode("utf-32-le"), np.uint32
    )
    return RaggedArray(
        chars, sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
    )


def append_newline(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that words cannot cross text boundaries in the flat array."""
    return pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")


def translate(
    chars: np.ndarray, map_fn: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each code point to ``map_fn(character)``, using a lookup table to call it once per distinct character."""
    alphabet = np.union1d(np.arange(128), chars[chars > 127])
    lookup_table = np.zeros(alphabet[-1] + 1, dtype)
    lookup_table[alphabet] = [
        map_fn(chr(code_point)) for code_point in alphabet.tolist()
    ]
    return lookup_table[chars]


@dataclass(frozen=True)
class Runs:
    """Words, lines or other spans: their offsets in the flat array, and their ``hashes`` grouped by text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray


def find_runs(
    texts: RaggedArray, in_span: np.ndarray, alone: np.ndarray | None = None
) -> Runs:
    """Find the maximal spans where ``in_span`` is true, splitting out each element flagged in ``alone`` as its own span.

    ``in_span`` must be false for the last element of each text.
    """
    boundaries = np.flatnonzero(np.diff(in_span, prepend=False))
    if alone is not None and alone.any():
        split_points = 1 + np.flatnonzero(
            in_span[:-1] & in_span[1:] & (alone[:-1] | alone[1:])
        )
        boundaries = np.sort(np.concatenate([boundaries, split_points, split_points]))
    starts, ends = boundaries[::2], boundaries[1::2]
    return Runs(
        starts,
        ends,
        RaggedArray(
            _hash_spans(texts.values, starts, ends),
            np.searchsorted(starts, texts.offsets),
        ),
    )


def spaced_words(texts: pa.Array) -> tuple[Runs, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the word spans and the byte array they index into."""
    data = utf8_bytes(pc.ascii_lower(append_newline(texts)))
    return (
        find_runs(
            data, (data.values != 0x20) & ((data.values < 0x09) | (data.values > 0x0D))
        ),
        data.values,
    )


def _hash_spans(
    code_units: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash spans of any length, eight bytes at a time."""
    data = np.concatenate([code_units.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    starts, sizes = starts * code_units.itemsize, (ends - starts) * code_units.itemsize

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            (
                uint64_windows[offsets]
                & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
            )
            + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    extra_block_counts = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_block_counts)
    block_offsets = 8 * ranges(1, extra_block_counts)
    np.add.at(
        hashes,
        span_indices,
        hash_blocks(
            starts[span_indices] + block_offsets, sizes[span_indices] - block_offsets
        ),
    )
    return hashes


class _RaggedBuffer:
    """A growable buffer of variable-length rows that avoids copying existing rows on every append."""

    def __init__(self, dtype: type):
        self._values = np.empty(1, dtype)
        self._offsets = np.zeros(1, np.int64)
        self.count = 0

    @property
    def rows(self) -> RaggedArray:
        return RaggedArray(
            self._values[: self._offsets[self.count]], self._offsets[: self.count + 1]
        )

    def add(self, rows: RaggedArray) -> None:
        used = self._offsets[self.count]
        self._values = self._with(self._values, used, rows.values)
        self._offsets = self._with(
            self._offsets, self.count + 1, rows.offsets[1:] + used
        )
        self.count += len(rows)

    @staticmethod
    def _with(buffer: np.ndarray, used: int, new_values: np.ndarray) -> np.ndarray:
        if used + len(new_values) > len(buffer):
            buffer, old_buffer = (
                np.empty(2 * (used + len(new_values)), buffer.dtype),
                buffer,
            )
            buffer[:used] = old_buffer[:used]
        buffer[used : used + len(new_values)] = new_values
        return buffer


def _as_strings(data: RaggedArray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(data), pa.py_buffer(data.offsets), pa.py_buffer(data.values)
    )


class WordEncodingCache:
    """Encodes texts word by word, caching about ``max_bytes`` of words so that few need to be re-encoded."""

    def __init__(self, encode_words: Callable[[pa.Array], RaggedArray], max_bytes: int):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = _RaggedBuffer(np.uint8)
        self._ids = _RaggedBuffer(np.int32)
        self._latest_in_slot = np.zeros(0, np.int32)

    def encode(self, texts: RaggedArray, is_word_start: np.ndarray) -> RaggedArray:
        """Encode UTF-8 ``texts`` to token ids, splitting before each byte flagged in ``is_word_start``."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = _as_strings(
            RaggedArray(texts.values, word_offsets)
        ).dictionary_encode()
        positions = self._positions(dict_encoded.dictionary)
        ids = self._ids.rows.take(positions).take(dict_encoded.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(word_offsets, texts.offsets)]
        )

    def _positions(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache position, inserting on a miss. String comparison guards against hash collisions."""
        if (
            not self._words.count
            or _as_strings(self._words.rows).nbytes > self._max_bytes
        ):
            self._words.count = self._ids.count = 0
            self._latest_in_slot = np.full(self._max_bytes // 3, -1, np.int32)
        data = utf8_bytes(words)
        slots = _hash_spans(data.values, data.offsets[:-1], data.offsets[1:]) % len(
            self._latest_in_slot
        )
        positions = self._latest_in_slot[slots]
        cached_words = _as_strings(self._words.rows).take(
            pa.array(positions, mask=positions < 0)
        )
        misses = pc.indices_nonzero(
            pc.not_equal(cached_words, words).fill_null(True)
        ).to_numpy()
        if len(misses):
            positions[misses] = self._latest_in_slot[slots[misses]] = (
                self._words.count + np.arange(len(misses))
            )
            self._ids.add(self._encode_words(words.take(misses)))
            self._words.add(utf8_bytes(words.take(misses)))
        return positions
