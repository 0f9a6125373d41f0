"""NumPy building blocks for work inside a task: lists of uneven length, 64-bit hashes and sorted keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_KEY = np.iinfo(np.uint64).max
# 2**64 divided by the golden ratio: an odd multiplier that spreads small numbers over all bits.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one. This is the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def random_odd_uint64(seed: int, *shape: int) -> np.ndarray:
    """Odd 64-bit numbers that are the same on every machine. A longer first axis only adds to them."""
    serial = np.arange(1, np.prod(shape) + 1, dtype=np.uint64) + (seed << 40)
    return (mix64(serial * GOLDEN_GAMMA) | 1).reshape(shape)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and size, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


@dataclass(frozen=True)
class RaggedArray:
    """Rows of uneven length in one flat array; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence], dtype: type) -> RaggedArray:
        values = np.concatenate(
            [np.empty(0, dtype), *(np.asarray(row, dtype) for row in rows)]
        )
        return cls(values, sizes_to_offsets([len(row) for row in rows]))

    @classmethod
    def from_arrow(cls, lists: pa.Array, null_item: int = 0) -> RaggedArray:
        """A null list is an empty row."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(null_item).to_numpy(), sizes_to_offsets(sizes)
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def totals(self, amounts: np.ndarray) -> np.ndarray:
        """Each row's sum of whole ``amounts``, of which there is one per value."""
        filled = self.sizes > 0
        sums = np.zeros(len(self), np.int64)
        sums[filled] = np.add.reduceat(
            amounts, self.offsets[:-1][filled], dtype=np.int64
        )
        return sums

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        return RaggedArray(self.values[ranges(starts, sizes)], sizes_to_offsets(sizes))

    def keep(self, wanted: np.ndarray) -> RaggedArray:
        """The same rows with only the ``wanted`` values."""
        return RaggedArray(self.values[wanted], sizes_to_offsets(self.totals(wanted)))

    def ending_in(self, value: int) -> RaggedArray:
        return RaggedArray(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self) + 1),
        )

    def distinct(self) -> RaggedArray:
        """Each row as a sorted set."""
        values = self.values.copy()
        for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            values[start:end].sort()
        first = np.ones(len(values) + 1, bool)
        first[1:-1] = values[1:] != values[:-1]
        first[self.offsets] = True
        return RaggedArray(values, self.offsets).keep(first[:-1])


class SortedKeys:
    """Distinct, ascending 64-bit hashes. A directory of their leading bits spares most probes the binary search."""

    def __init__(self, keys: np.ndarray):
        bits = min(len(keys).bit_length() + 3, 21)
        self._keys = np.append(keys, np.uint64(MAX_KEY))
        self._shift = 64 - bits
        self._directory = np.searchsorted(
            keys, np.arange(1 << bits, dtype=np.uint64) << self._shift
        ).astype(np.int32)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted key, or -1."""
        flat = wanted.ravel()
        at = self._directory.take((flat >> self._shift).view(np.int64)).astype(np.int64)
        further = np.flatnonzero(self._keys.take(at) < flat)
        at[further] = np.searchsorted(self._keys, flat[further])
        at[(self._keys.take(at) != flat) | (at == len(self._keys) - 1)] = -1
        return at.reshape(wanted.shape)
