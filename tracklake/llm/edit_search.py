"""Fuzzy passage search under word-level edit distance, using a CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each step emits the
current word, and a hash of that word and the step decides whether to advance. Two walks misaligned by an edit
resynchronize, so a small edit distance maps to a small Hamming distance. Each LSH key samples a few steps of one
walk. Windows and passages that share a key are candidates, which are then verified by exact edit distance.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracklake.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    SortedKeys,
    mix64,
    sizes_to_offsets,
    random_odd_uint64,
)
from tracklake.llm.texts import Runs, code_points, find_runs, translate, append_newline

MAX_PASSAGE_WORDS = 64
_KEYS_PER_WALK = 4
_STEPS_PER_KEY = 3
# Maximum gap between a key's sampled steps: small enough to stay aligned, large enough to sample different words.
_STEP_GAP = 6
_SIMULATION_TRIALS = 2000
_WINDOW_WALKS_PER_BATCH = 1 << 16
# Occurrences of a passage that start at most this many words apart are merged into one match.
_MERGE_DISTANCE_WORDS = 3 * MAX_PASSAGE_WORDS
# Unicode name prefixes of scripts written without spaces, and a flag bit above the code point range to mark them.
_UNSPACED_SCRIPTS = (
    *(
        "CJK ",
        "IDEOGRAPHIC ",
        "HIRAGANA ",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "BOPOMOFO ",
        "YI ",
    ),
    *(
        "THAI ",
        "LAO ",
        "KHMER ",
        "MYANMAR ",
        "TAI ",
        "NEW TAI ",
        "JAVANESE ",
        "BALINESE ",
    ),
)
_UNSPACED_FLAG = 1 << 21


def _encode_word_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    is_unspaced = unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
    return ord(character.casefold()[0]) | _UNSPACED_FLAG * is_unspaced


def _letter_width(character: str) -> int:
    return (
        1 + (unicodedata.east_asian_width(character) == "W")
        if _encode_word_character(character)
        else 0
    )


def letter_counts(texts: pa.Array) -> np.ndarray:
    """Count letters and digits per text. Wide characters, such as ideographs, carry more information and count twice."""
    codepoints = code_points(append_newline(texts))
    return codepoints.totals(translate(codepoints.values, _letter_width, np.uint8))


def plain_words(texts: pa.Array) -> Runs:
    """Tokenize into case-folded runs of letters and digits, with ``starts`` and ``ends`` relative to each text.

    In scripts without spaces a run would span a whole clause, so each character is a separate token.
    """
    terminated = append_newline(texts)
    # Sharp s is the only common letter that expands to two in upper case. The added character is excluded from offsets.
    codepoints = code_points(pc.replace_substring(terminated, "ß", "ßs"))
    letters = translate(codepoints.values, _encode_word_character, np.uint32)
    words = find_runs(
        RaggedArray(letters, codepoints.offsets),
        letters > 0,
        alone=letters >= _UNSPACED_FLAG,
    )
    expansions = np.flatnonzero(codepoints.values == ord("ß"))
    text_starts = np.repeat(
        codepoints.offsets[:-1] - np.searchsorted(expansions, codepoints.offsets[:-1]),
        words.hashes.sizes,
    )
    starts, ends = (
        offsets - np.searchsorted(expansions, offsets) - text_starts
        for offsets in (words.starts, words.ends)
    )
    return Runs(starts, ends, words.hashes)


def random_walks(
    words: np.ndarray, starts: np.ndarray, num_steps: int, num_walks: int
) -> np.ndarray:
    """Return each walk's offset from its start before each step, with shape (starts, walks, steps)."""
    multipliers = random_odd_uint64(6, num_walks, 2 * MAX_PASSAGE_WORDS)
    walk_offsets = np.zeros((num_steps, len(starts), num_walks), np.uint8)
    for step in range(1, num_steps):
        current_words = words.take(
            starts[:, None] + walk_offsets[step - 1], mode="clip"
        )
        walk_offsets[step] = walk_offsets[step - 1] + (
            current_words * multipliers[:, step] >> 63
        )
    return np.ascontiguousarray(walk_offsets.transpose(1, 2, 0))


def sampled_keys(
    words: np.ndarray,
    starts: np.ndarray,
    words_left: np.ndarray,
    walk_offsets: np.ndarray,
    size: int,
) -> np.ndarray:
    """Return the LSH keys of ``size``-word windows, in walk order. Offsets past ``size`` or ``words_left`` are padding."""
    _, num_walks, num_steps = walk_offsets.shape
    multipliers = random_odd_uint64(
        100 + size, num_walks, _KEYS_PER_WALK, _STEPS_PER_KEY
    )
    gap = min(_STEP_GAP, 2 * size // _STEPS_PER_KEY)
    first_steps = (multipliers[:, :, 0] >> 32).view(np.int64) % (
        2 * size - gap * (_STEPS_PER_KEY - 1)
    )
    columns = (first_steps + num_steps * np.arange(num_walks)[:, None]).ravel()
    keys = np.zeros((len(starts), len(columns)), np.uint64)
    windows = words.take(starts[:, None] + np.arange(size + 1), mode="clip")
    windows[np.arange(size + 1) >= np.minimum(words_left, size)[:, None]] = 1
    row_starts = np.arange(0, windows.size, size + 1)[:, None]
    for sample in range(_STEPS_PER_KEY):
        positions = np.minimum(
            walk_offsets.reshape(len(starts), -1).take(columns + sample * gap, axis=1),
            size,
        )
        keys += windows.take(row_starts + positions) * multipliers[:, :, sample].ravel()
    return keys


def _passage_keys(
    passages: RaggedArray, sizes: np.ndarray, num_walks: int
) -> np.ndarray:
    keys = np.empty((len(passages), num_walks * _KEYS_PER_WALK), np.uint64)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        starts = passages.offsets[rows]
        walk_offsets = random_walks(passages.values, starts, 2 * size, num_walks)
        keys[rows] = sampled_keys(
            passages.values, starts, passages.sizes[rows], walk_offsets, size
        )
    return keys


def edit_budget(size: int, max_edit_ratio: float) -> int:
    return int(size * max_edit_ratio + 1e-9)


def walks_for_recall(max_edit_ratio: float, recall: float) -> int:
    """Return the minimum number of walks that reaches the target ``recall`` on simulated leaked passages.

    Simulates the worst case: maximum-length passages, the full edit budget and a single window per passage.
    """
    rng = np.random.default_rng(0)
    originals = rng.integers(
        1 << 64, size=(_SIMULATION_TRIALS, MAX_PASSAGE_WORDS), dtype=np.uint64
    )
    is_edited = rng.random(originals.shape).argsort(axis=1) < edit_budget(
        MAX_PASSAGE_WORDS, max_edit_ratio
    )
    # Words emitted at an edited position: 0 is a deletion, 1 a substitution and 2 an insertion.
    counts = np.where(is_edited, rng.integers(3, size=is_edited.shape), 1)
    values = np.repeat(originals.ravel(), counts.ravel())
    new_word_indices = sizes_to_offsets(counts.ravel())[:-1][
        (is_edited & (counts > 0)).ravel()
    ]
    values[new_word_indices] = rng.integers(
        1 << 64, size=len(new_word_indices), dtype=np.uint64
    )
    versions = RaggedArray.from_lists(originals, np.uint64), RaggedArray(
        values, sizes_to_offsets(counts.sum(axis=1))
    )

    required_walks, num_walks = np.full(_SIMULATION_TRIALS, np.inf), 8
    while np.isfinite(required_walks).mean() < recall:
        missed = np.flatnonzero(np.isinf(required_walks))
        sizes = np.full(len(missed), MAX_PASSAGE_WORDS)
        collisions = np.equal(
            *(
                _passage_keys(version.take(missed), sizes, num_walks)
                for version in versions
            )
        )
        required_walks[missed] = np.where(
            collisions.any(axis=1),
            collisions.argmax(axis=1) // _KEYS_PER_WALK + 1,
            np.inf,
        )
        num_walks *= 2
    return int(np.quantile(required_walks, recall, method="inverted_cdf"))


def find_best_match_end(
    passage: Sequence[int], segment: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``passage`` to any span of ``segment``, and the end of the first such span.

    Uses the bit-parallel edit distance algorithm (Myers, 1999).
    """
    position_masks: dict[int, int] = {}
    for position, word in enumerate(passage):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(passage)) - 1
    last_bit = len(passage) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(passage)
    best = (distance, 0)
    for end, word in enumerate(segment, 1):
        match_mask = position_masks.get(word, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _grams(words: np.ndarray) -> dict[int, np.ndarray]:
    """Return the hash keys of the bigram and trigram starting at each word."""
    bigrams = words * GOLDEN_GAMMA + np.roll(words, -1)
    return {2: bigrams, 3: bigrams * GOLDEN_GAMMA + np.roll(words, -2)}


@dataclass(frozen=True)
class PassageMatch:
    """A match of passage index ``passage`` in text index ``text``. ``start`` and ``end`` index the flat word array."""

    text: int
    passage: int
    start: int
    end: int
    edits: int


class ExactIndex:
    """Hash index of distinct passages for exact word-level matching."""

    def __init__(self, passages: RaggedArray):
        self._tables = {}
        for size, ngram_keys in self._growing_grams(
            passages.values, int(passages.sizes.max(initial=0))
        ):
            rows = np.flatnonzero(passages.sizes == size)
            if len(rows):
                keys = ngram_keys[passages.offsets[rows]]
                self._tables[size] = SortedKeys(np.sort(keys)), rows[keys.argsort()]

    def search(self, texts: RaggedArray) -> Iterator[PassageMatch]:
        """Yield the exact matches of each passage, keeping only the first in each group of nearby occurrences."""
        word_text_ids = texts.owners
        for size, ngram_keys in self._growing_grams(
            texts.values, max(self._tables, default=0)
        ):
            if size not in self._tables:
                continue
            key_index, key_passage_ids = self._tables[size]
            key_positions = key_index.find(ngram_keys)
            starts = np.flatnonzero(key_positions >= 0)
            starts = starts[word_text_ids[starts] == word_text_ids[starts + size - 1]]
            starts = starts[key_positions[starts].argsort(kind="stable")]
            passage_ids = key_passage_ids[key_positions[starts]]
            text_ids = word_text_ids[starts]
            is_first = np.ones(len(starts), bool)
            is_first[1:] = (
                (np.diff(passage_ids) != 0)
                | (np.diff(text_ids) != 0)
                | (np.diff(starts) > _MERGE_DISTANCE_WORDS)
            )
            for text_id, passage_id, start in np.column_stack(
                [text_ids, passage_ids, starts]
            )[is_first].tolist():
                yield PassageMatch(text_id, passage_id, start, start + size, 0)

    @staticmethod
    def _growing_grams(
        words: np.ndarray, max_size: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each size from 1 to ``max_size`` with the hash keys of all n-grams of that size."""
        keys = words
        for size in range(1, max_size + 1):
            yield size, keys
            keys = mix64(keys[:-1]) + words[size:]


class PassageIndex:
    """LSH index of passages of up to ``MAX_PASSAGE_WORDS`` words."""

    def __init__(self, passages: RaggedArray, max_edit_ratio: float, num_walks: int):
        self._passages = passages
        self._edit_share = max_edit_ratio
        self._walks = num_walks
        self._sizes = np.unique(passages.sizes).tolist()
        words_left = np.repeat(passages.offsets[1:], passages.sizes) - np.arange(
            len(passages.values)
        )
        self._known = {
            n: SortedKeys(np.unique(keys[words_left >= n]))
            for n, keys in _grams(passages.values).items()
        }
        keys = _passage_keys(passages, passages.sizes, num_walks)
        unique_keys, counts = np.unique(keys, return_counts=True)
        self._keys = SortedKeys(unique_keys)
        self._holders = RaggedArray(
            (keys.argsort(axis=None) // keys.shape[1]).astype(np.int32),
            sizes_to_offsets(counts),
        )

    @staticmethod
    def bytes_per_passage(num_walks: int) -> int:
        return 20 * num_walks * _KEYS_PER_WALK + 24 * MAX_PASSAGE_WORDS

    def search(self, texts: RaggedArray) -> Iterator[PassageMatch]:
        """Yield the best match within the edit budget for each text segment that shares LSH keys with a passage."""
        passage_ids, starts = np.divmod(self._candidates(texts), len(texts.values) + 1)
        text_ids = np.searchsorted(texts.offsets, starts, side="right") - 1
        is_boundary = (
            (np.diff(passage_ids) != 0)
            | (np.diff(text_ids) != 0)
            | (np.diff(starts) > _MERGE_DISTANCE_WORDS)
        )
        for group in (
            np.split(np.arange(len(starts)), np.flatnonzero(is_boundary) + 1)
            if len(starts)
            else []
        ):
            text_id = int(text_ids[group[0]])
            passage_id = int(passage_ids[group[0]])
            passage = self._passages[passage_id].tolist()
            offset = max(starts[group[0]] - len(passage), texts.offsets[text_id])
            segment = texts.values[
                offset : min(
                    starts[group[-1]] + 2 * len(passage), texts.offsets[text_id + 1]
                )
            ].tolist()
            max_edits = edit_budget(len(passage), self._edit_share)
            if len(set(passage).difference(segment)) > max_edits:
                continue
            distance, end = find_best_match_end(passage, segment)
            if distance <= max_edits:
                _, length = find_best_match_end(
                    passage[::-1], segment[max(end - 2 * len(passage), 0) : end][::-1]
                )
                yield PassageMatch(
                    text_id, passage_id, offset + end - length, offset + end, distance
                )

    def _candidates(self, texts: RaggedArray) -> np.ndarray:
        """Return the distinct (passage, window start) pairs that share an LSH key, encoded as sorted integers."""
        starts, words_left, size_masks = self._windows(texts)
        candidates = [np.empty(0, np.int64)]
        batch_size = max(_WINDOW_WALKS_PER_BATCH // self._walks, 1)
        for batch_start in range(0, len(starts), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            # A window's walk is a prefix of the walk over any longer window, so it is computed once for all sizes.
            walk_offsets = random_walks(
                texts.values, starts[batch], 2 * self._sizes[-1], self._walks
            )
            for size in self._sizes:
                rows = np.flatnonzero(size_masks[batch] >> (size - 1) & 1)
                if len(rows):
                    window_starts = starts[batch][rows]
                    buckets = self._keys.find(
                        sampled_keys(
                            texts.values,
                            window_starts,
                            words_left[batch][rows],
                            walk_offsets[rows],
                            size,
                        )
                    )
                    window_indices = np.nonzero(buckets >= 0)[0]
                    postings = self._holders.take(buckets[buckets >= 0])
                    pairs = (
                        postings.values * np.int64(len(texts.values) + 1)
                        + window_starts[window_indices][postings.owners]
                    )
                    candidates.append(np.unique(pairs))
        return np.unique(np.concatenate(candidates))

    def _windows(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window starts to embed, the words left in their texts, and a bitmask of feasible sizes for each.

        Prefilters by n-gram count: each edit changes at most ``n`` of a passage's n-grams, which gives a lower bound on
        the indexed n-grams in a matching window. Skipping windows below that bound causes no false negatives.
        """
        words_left = np.repeat(texts.offsets[1:], texts.sizes) - np.arange(
            len(texts.values)
        )
        # The uint8 prefix sums overflow, but their differences over a window are still correct.
        prefix_sums = {
            n: np.cumsum(
                np.pad(
                    (self._known[n].find(keys) >= 0) & (words_left >= n),
                    (1, MAX_PASSAGE_WORDS),
                ),
                dtype=np.uint8,
            )
            for n, keys in _grams(texts.values).items()
        }
        size_masks = np.zeros(len(words_left), np.uint64)
        for size in self._sizes:
            min_hits = {
                n: max(size - n + 1 - n * edit_budget(size, self._edit_share), 0)
                for n in prefix_sums
            }
            starts = np.flatnonzero(
                prefix_sums[2][size : size + len(words_left)]
                - prefix_sums[2][: len(words_left)]
                >= min_hits[2]
            )
            for n, counts in prefix_sums.items():
                starts = starts[
                    counts[starts + np.minimum(words_left[starts], size)]
                    - counts[starts]
                    >= min_hits[n]
                ]
            size_masks[starts] |= 1 << (size - 1)
        starts = np.flatnonzero(size_masks)
        return starts, words_left[starts], size_masks[starts]
