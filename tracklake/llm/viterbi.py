"""Segment words into SentencePiece pieces with Viterbi search, vectorised over words of equal length.

For a unigram model, the best path maximises the sum of piece scores. A BPE model's scores are only merge ranks, so
maximising their sum would not reproduce the tokenisation used in training. For BPE, the search also constrains the
transitions between pieces: a transition is valid only if running BPE on the two pieces' characters yields exactly
those two pieces. Exactly one path consists of valid transitions, and it is the BPE encoding (Berglund and van der
Merwe, 2023).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tracklake.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    SortedKeys,
    mix64,
    sizes_to_offsets,
    ranges,
)
from tracklake.llm.texts import code_points

NO_PIECE = -1
_UNKNOWN_PENALTY = 10.0
_CHAR_BATCH_SIZE = 1 << 16
_PAIR_HASH_BITS = 22
_VERDICT_BITS = 20


def _character_keys(codepoints: np.ndarray) -> np.ndarray:
    return mix64(codepoints.astype(np.uint64) + 1)


def _pair_slots(codepoints: np.ndarray) -> np.ndarray:
    return (codepoints[:-1] * np.uint32(0x01000193) + codepoints[1:]) * np.uint32(
        GOLDEN_GAMMA >> 32
    ) >> (32 - _PAIR_HASH_BITS)


class PieceTable:
    """A model's normal pieces, indexed by id and by sorted hash key. All other ids map to an empty piece.

    Arrays indexed by id have a trailing sentinel entry, which ``NO_PIECE`` selects.
    """

    def __init__(
        self, pieces: list[str], scores: list[float], unknown_id: int, is_bpe: bool
    ):
        codepoints = code_points(pa.array(pieces))
        self.unknown_id = unknown_id
        self.sizes = codepoints.sizes
        self.widest = int(codepoints.sizes.max())
        self._powers = np.array(
            [
                pow(GOLDEN_GAMMA, exponent, 1 << 64)
                for exponent in range(self.widest + 1)
            ],
            np.uint64,
        )
        remaining_chars = np.repeat(
            codepoints.offsets[1:] - 1, codepoints.sizes
        ) - np.arange(len(codepoints.values))
        hash_terms = _character_keys(codepoints.values) * self._powers[remaining_chars]
        self._keys = codepoints.totals(hash_terms.view(np.int64)).view(np.uint64)
        normal_ids = np.flatnonzero(codepoints.sizes)
        sorted_ids = normal_ids[np.argsort(self._keys[normal_ids])]
        self._sorted = SortedKeys(self._keys[sorted_ids])
        self._ids = np.append(sorted_ids, NO_PIECE).astype(np.int32)
        self._inner_pairs = np.zeros(1 << _PAIR_HASH_BITS, bool)
        self._inner_pairs[_pair_slots(codepoints.values)[remaining_chars[:-1] > 0]] = (
            True
        )
        self._scores = np.append(scores, -np.inf)
        self._scores[unknown_id] = self._scores[normal_ids].min() - _UNKNOWN_PENALTY
        self._merges = _Merges(pieces, scores) if is_bpe else None

    def find(self, keys: np.ndarray) -> np.ndarray:
        return self._ids[self._sorted.find(keys)]

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the piece id for the concatenation of each ``left`` and ``right`` pair."""
        return self.find(
            self._keys[left] * self._powers[self.sizes[right]] + self._keys[right]
        )

    def starts_word(self, codepoints: np.ndarray) -> np.ndarray:
        """Flag split points that preserve the encoding: between characters that are not adjacent in any piece."""
        return np.append(True, ~self._inner_pairs[_pair_slots(codepoints)])[
            : len(codepoints)
        ]

    def segment(self, words: RaggedArray) -> np.ndarray:
        """Return the best-path piece ending at each code point of ``words``. Words must be non-empty."""
        piece_ids = np.empty(len(words.values), np.int32)
        lengths = words.sizes
        for length in np.unique(lengths).tolist():
            starts = words.offsets[:-1][lengths == length]
            for batch_starts in np.array_split(
                starts, min(len(starts), -(-len(starts) * length // _CHAR_BATCH_SIZE))
            ):
                positions = np.arange(length)[:, None] + batch_starts
                piece_ids[positions] = self._best_paths(
                    self._lattice(words.values[positions])
                )
        return piece_ids

    def _lattice(self, codepoints: np.ndarray) -> np.ndarray:
        """Build the lattice of pieces ending at each position, longest first, from a (position, word) array."""
        word_length, num_words = codepoints.shape
        width = min(word_length, self.widest)
        lattice = np.full((word_length, width, num_words), NO_PIECE, np.int32)
        char_keys = keys = _character_keys(codepoints)
        for offset in range(width):
            lattice[offset:, -1 - offset] = self.find(keys)
            keys = keys[:-1] * GOLDEN_GAMMA + char_keys[offset + 1 :]
        lattice[:, -1][lattice[:, -1] == NO_PIECE] = self.unknown_id
        return lattice

    def _best_paths(self, lattice: np.ndarray) -> np.ndarray:
        word_length, width, num_words = lattice.shape
        word_idx = np.arange(num_words)
        best_score = np.zeros((word_length + 1, num_words))
        last_piece = np.full((word_length + 1, num_words), NO_PIECE, np.int32)
        backpointer = np.zeros((word_length + 1, num_words), np.int64)
        for end in range(1, word_length + 1):
            start = max(end - width, 0)
            pieces = lattice[end - 1, start - end :]
            scores = best_score[start:end] + self._scores[pieces]
            if self._merges:
                has_transition = (pieces != NO_PIECE) & (
                    last_piece[start:end] != NO_PIECE
                )
                is_valid = self._merges.reachable[pieces]
                is_valid[has_transition] &= self._merges.stay_apart(
                    last_piece[start:end][has_transition], pieces[has_transition], self
                )
                scores[~is_valid] = -np.inf
            best_idx = scores.argmax(axis=0)
            best_score[end], last_piece[end], backpointer[end] = (
                scores[best_idx, word_idx],
                pieces[best_idx, word_idx],
                start + best_idx,
            )

        on_path = np.zeros((word_length + 1, num_words), bool)
        end = np.full(num_words, word_length)
        while end.any():
            on_path[end, word_idx] = True
            end = backpointer[end, word_idx]
        return np.where(on_path, last_piece, NO_PIECE)[1:]


class _Merges:
    """The final BPE merge that produces each piece: its two ``parts`` and its ``rank``."""

    def __init__(self, pieces: list[str], scores: list[float]):
        vocab = {piece: piece_id for piece_id, piece in enumerate(pieces) if piece}
        ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
        self.rank = np.where([len(piece) > 1 for piece in pieces], ranks, -1)
        self.parts = np.zeros((2, len(pieces)), np.int64)
        self.reachable = np.append(self.rank < 0, False)
        self._verdicts: np.ndarray | None = None
        for piece, piece_id in vocab.items():
            parts, rank = list(piece), -1
            while len(parts) > 1:
                candidates = enumerate(map(str.__add__, parts, parts[1:]))
                merges = [
                    (ranks[vocab[candidate]], pos)
                    for pos, candidate in candidates
                    if candidate in vocab
                ]
                if not merges:
                    break
                prev_rank, (rank, pos) = rank, min(merges)
                if len(parts) == 2:
                    if rank < prev_rank or not vocab.keys() >= set(parts):
                        raise ValueError(
                            f"Piece {piece!r} does not come from merging earlier pieces."
                        )
                    self.parts[:, piece_id], self.reachable[piece_id] = [
                        vocab[part] for part in parts
                    ], True
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, table: PieceTable
    ) -> np.ndarray:
        """Return whether BPE would produce each pair of adjacent pieces without merging across their boundary."""
        if self._verdicts is None:
            self._verdicts = np.full(1 << _VERDICT_BITS, -1)
        # Direct-mapped cache: each slot stores the last pair hashed to it, with the result in the lowest bit.
        pair_keys = left.astype(np.int64) << 31 | right
        slots = (pair_keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - _VERDICT_BITS)).view(
            np.int64
        )
        entries = self._verdicts.take(slots)
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            is_valid = self._undo_merges(left[misses], right[misses], table)
            entries[misses] = self._verdicts[slots[misses]] = (
                pair_keys[misses] << 1 | is_valid
            )
        return entries & 1 == 1

    def _undo_merges(
        self, left: np.ndarray, right: np.ndarray, table: PieceTable
    ) -> np.ndarray:
        """Check whether each pair of pieces is a valid transition by undoing their merges in reverse order.

        A pair is invalid if, at any step, the two parts at the boundary could have merged before the merge that was
        actually applied. Rank ties go to the leftmost merge.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.flatnonzero(
            (left != table.unknown_id) & (right != table.unknown_id)
        )
        left = left[pending]
        right = right[pending]
        next_rank = len(self.rank)
        while len(pending):
            merged_ids = table.joined(left, right)
            crosses_boundary = (merged_ids != NO_PIECE) & (
                self.rank[merged_ids] < next_rank
            )
            is_valid[pending[crosses_boundary]] = False
            still_pending = ~crosses_boundary & (
                (self.rank[left] >= 0) | (self.rank[right] >= 0)
            )
            pending = pending[still_pending]
            left = left[still_pending]
            right = right[still_pending]
            left_merged_last = self.rank[left] > self.rank[right]
            next_rank = np.where(
                left_merged_last, self.rank[left], self.rank[right] + 1
            )
            left = np.where(left_merged_last, self.parts[1, left], left)
            right = np.where(left_merged_last, right, self.parts[0, right])
        return is_valid


def spell_out_unknowns(
    piece_ids: RaggedArray,
    utf8_bytes: RaggedArray,
    unknown_id: int,
    byte_ids: np.ndarray,
) -> RaggedArray:
    """Map piece end positions from characters to UTF-8 bytes, encoding unknown characters as byte pieces."""
    char_starts = np.flatnonzero(utf8_bytes.values & 0xC0 != 0x80)
    char_widths = np.diff(char_starts, append=len(utf8_bytes.values))
    ids_by_byte = np.full(len(utf8_bytes.values), NO_PIECE, np.int32)
    ids_by_byte[sizes_to_offsets(char_widths)[1:] - 1] = piece_ids.values
    is_unknown = piece_ids.values == unknown_id
    fallback_positions = ranges(char_starts[is_unknown], char_widths[is_unknown])
    ids_by_byte[fallback_positions] = byte_ids[utf8_bytes.values[fallback_positions]]
    return RaggedArray(ids_by_byte, utf8_bytes.offsets)
