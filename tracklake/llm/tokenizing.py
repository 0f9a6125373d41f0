"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tracklake.llm.arrays import RaggedArray, sizes_to_offsets
from tracklake.llm.texts import WordEncodingCache, utf8_bytes

_WORD_BATCH_SIZE = 256
_LETTER, _PUNCTUATION, _NOT_SPACE = 1, 2, 4
# The leading UTF-8 bytes of all whitespace characters.
_SPACE_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_BYTE_CLASSES = bytes(
    _LETTER * (chr(byte) in string.ascii_letters)
    + _PUNCTUATION * (chr(byte) in string.punctuation + "\n")
    + _NOT_SPACE * (byte not in _SPACE_BYTES)
    for byte in range(256)
)
# A space followed by Latin, Greek or Cyrillic letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = r"\A [A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+\z"


def _byte_characters() -> np.ndarray:
    """Build the byte-to-Unicode table: alphabet bytes map to themselves, the rest to code points from U+0100 up."""
    alphabet = pre_tokenizers.ByteLevel.alphabet()
    needs_remap = np.array([chr(byte) not in alphabet for byte in range(256)])
    return np.where(needs_remap, 255 + np.cumsum(needs_remap), np.arange(256)).astype(
        "<u2"
    )


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> RaggedArray:
    # Encode one text per call: the library would parallelise a larger batch across cores allocated to other tasks.
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    return RaggedArray.from_lists([encoding.ids for (encoding,) in encodings], np.int32)


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level tokenizers never merge across word boundaries, so texts are split into words and each distinct word is
    encoded once and cached, which is several times faster. Other tokenizers encode one full text at a time.
    """

    def __init__(self, path: str, memo_bytes: int = 24 << 20):
        self._tokenizer = tokenizer = Tokenizer.from_str(
            Path(path).read_text(encoding="utf-8")
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int32)
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._model_only = Tokenizer(tokenizer.model)
        self._byte_characters = _byte_characters()
        self._memo = (
            WordEncodingCache(self._encode_words, memo_bytes)
            if self._keeps_words_apart(vocabulary)
            else None
        )

    def _keeps_words_apart(self, vocabulary: dict[str, int]) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text yields an empty sequence."""
        if self._memo is None:
            return _encode_batch(self._tokenizer, texts.fill_null("").to_pylist())
        text_bytes = utf8_bytes(texts)
        byte_classes = np.frombuffer(
            text_bytes.values.tobytes().translate(_BYTE_CLASSES), np.uint8
        )
        is_word_start = (text_bytes.values == ord(" ")) & (
            np.roll(byte_classes, -1) & _NOT_SPACE > 0
        )
        is_word_start[text_bytes.offsets[1:][text_bytes.sizes > 0] - 1] = False
        is_word_start |= (byte_classes & _PUNCTUATION > 0) & (
            np.roll(byte_classes, 1) & _LETTER > 0
        )
        for row in np.flatnonzero(self._hold_added_token(texts)):
            is_word_start[text_bytes.offsets[row] : text_bytes.offsets[row + 1]] = False
        return self._memo.encode(text_bytes, is_word_start)

    def _hold_added_token(self, texts: pa.Array) -> np.ndarray:
        """Flag texts with an added token. They must not be split, as added tokens match before pre-tokenization."""
        has_added_token = np.zeros(len(texts), bool)
        for token in self._added:
            has_added_token[
                pc.indices_nonzero(
                    pc.match_substring_regex(texts, rf"\Q{token}\E")
                ).to_numpy()
            ] = True
        return has_added_token

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words. Plain words skip pre-tokenization: they are concatenated, encoded and split by byte length."""
        is_plain = np.asarray(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        ) & ~self._hold_added_token(words)
        plain_bytes = utf8_bytes(words.filter(is_plain))
        mapped_text = (
            self._byte_characters[plain_bytes.values].tobytes().decode("utf-16-le")
        )
        chunks = [
            mapped_text[start:end]
            for start, end in pairwise(
                [*plain_bytes.offsets[:-1:_WORD_BATCH_SIZE], len(mapped_text)]
            )
        ]
        plain_ids = _encode_batch(self._model_only, chunks).values
        token_starts = sizes_to_offsets(self._token_bytes[plain_ids])
        word_offsets = np.searchsorted(token_starts, plain_bytes.offsets[:-1])
        if not np.array_equal(token_starts[word_offsets], plain_bytes.offsets[:-1]):
            # This vocabulary has tokens that cross word boundaries, so encode each word separately.
            return _encode_batch(self._tokenizer, words.to_pylist())
        other_ids = _encode_batch(self._tokenizer, words.filter(~is_plain).to_pylist())
        ids = RaggedArray(
            np.append(plain_ids, other_ids.values),
            np.append(word_offsets, other_ids.offsets + len(plain_ids)),
        )
        return ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_bytes) + np.cumsum(~is_plain)
            )
            - 1
        )
