"""Candidate generation for Hamming distance search on 64-bit fingerprints, using the generalized pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1, so that the thresholds sum to
``distance - m + 1``. Two fingerprints within ``distance`` bits then differ by no more than the threshold in at least
one partition (Qin et al., 2018). Any such allocation finds all neighbors, so each fingerprint uses its cheapest one:
it skips partitions where its value is common and searches a larger radius where its value is rare.
Correlated bits are grouped together to maximize the difference in selectivity between partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FINGERPRINT_BITS = 64
# Values are counted exactly in segments of up to this many bits. Segments of a wider partition are assumed independent.
SEGMENT_BITS = 16
# Each probe is a row to shuffle and join, and costs as much as verifying this many candidates.
PROBE_COST = 16


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def bit_moments(fingerprints: np.ndarray) -> np.ndarray:
    """Return the bit co-occurrence matrix. An extra always-set bit puts the fingerprint count at ``[-1, -1]``."""
    bits = np.column_stack([bit_matrix(fingerprints), np.ones(len(fingerprints))])
    return bits.T @ bits


def _hamming_ball_size(width: int, threshold: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(threshold + 1))


def _even_shares(total: int, num_parts: int) -> list[int]:
    return [len(range(start, total, num_parts)) for start in range(num_parts)]


def choose_partition_count(num_fingerprints: float, distance: int) -> int:
    """Return the cheapest partition count for uniformly distributed fingerprints.

    Larger datasets need wider partitions.
    """

    def estimate_cost(num_partitions: int) -> float:
        allocations = zip(
            _even_shares(FINGERPRINT_BITS, num_partitions),
            _even_shares(distance + 1, num_partitions),
        )
        return sum(
            _hamming_ball_size(width, budget - 1)
            * (PROBE_COST + num_fingerprints / 2**width)
            for width, budget in allocations
        )

    return min(range(1, distance + 2), key=estimate_cost)


def correlated_partitions(moments: np.ndarray, num_partitions: int) -> list[np.ndarray]:
    """Group the bits into ``num_partitions`` evenly sized partitions.

    Seed each with the most correlated unassigned bit, then greedily add the bit most correlated with those selected.
    """
    means = moments[-1, :-1] / max(moments[-1, -1], 1)
    covariance = moments[:-1, :-1] / max(moments[-1, -1], 1) - np.outer(means, means)
    std_devs = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(std_devs, std_devs))
    np.fill_diagonal(abs_correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in _even_shares(FINGERPRINT_BITS, num_partitions):
        selected = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(selected) < width:
            selected.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, selected)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(selected))
    return partitions


def _pieces(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / SEGMENT_BITS))


def _values(bits: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def _bit_mask(bits: Sequence[int]) -> int:
    return sum(1 << int(bit) for bit in bits)


def value_counts(
    fingerprints: np.ndarray, partitions: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a histogram of fingerprint values for each segment of each partition."""
    bits = bit_matrix(fingerprints)
    segments = [segment for partition in partitions for segment in _pieces(partition)]
    return np.array(
        [
            np.bincount(_values(bits, segment), minlength=1 << SEGMENT_BITS)
            for segment in segments
        ]
    )


def cheapest_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the thresholds that minimize the total cost for each row.

    ``costs[p, t + 1, row]`` is the cost of threshold ``t`` in partition ``p``. Uses dynamic programming over the
    partitions, where a threshold ``t`` consumes ``t + 1`` of a total budget of ``distance + 1``.
    """
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(len(partition_costs))
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        choices.append(np.array([option.argmin(axis=0) for option in options]))
    rows = np.arange(costs.shape[2])
    remaining = np.full(costs.shape[2], costs.shape[1] - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.insert(0, choice[remaining, rows])
        remaining = remaining - allocations[0]
    return np.array([remaining, *allocations]) - 1


@dataclass(frozen=True)
class Pigeonholes:
    """Selectivity statistics for choosing thresholds and generating probes.

    ``shares[p][segment][d, value]`` is the fraction of all ``total`` fingerprints at Hamming distance ``d`` from
    ``value`` in that segment of partition ``p``.
    """

    distance: int
    total: int
    partitions: Sequence[np.ndarray]
    shares: Sequence[Sequence[np.ndarray]]

    @classmethod
    def of_counts(
        cls, counts: np.ndarray, partitions: Sequence[np.ndarray], distance: int
    ) -> Pigeonholes:
        """Build the index from the ``value_counts`` histograms of all fingerprints."""
        total = int(counts[0].sum())
        histograms = iter(counts)

        def build_distance_table(width: int) -> np.ndarray:
            table = np.zeros((distance + 1, 1 << width), np.float32)
            table[0] = next(histograms)[: 1 << width] / max(total, 1)
            for bit in range(width):
                table[1:] += table[:-1, np.arange(1 << width) ^ 1 << bit]
            return table

        distance_tables = [
            [build_distance_table(len(segment)) for segment in _pieces(partition)]
            for partition in partitions
        ]
        return cls(distance, total, partitions, distance_tables)

    @property
    def masks(self) -> np.ndarray:
        return np.array(
            [_bit_mask(partition) for partition in self.partitions], np.uint64
        ).view(np.int64)

    def candidates(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate how many fingerprints are within ``t`` bits of each row in partition ``p``, as ``[p, t, row]``."""
        bits, estimates = bit_matrix(fingerprints), []
        for partition, tables in zip(self.partitions, self.shares):
            pmf, *other_pmfs = [
                table[:, _values(bits, segment)]
                for segment, table in zip(_pieces(partition), tables)
            ]
            for other_pmf in other_pmfs:
                pmf = np.array(
                    [
                        (pmf[: d + 1] * other_pmf[d::-1]).sum(axis=0)
                        for d in range(self.distance + 1)
                    ]
                )
            estimates.append(pmf.cumsum(axis=0, dtype=np.float64) * self.total)
        return np.array(estimates)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the optimal threshold for each partition and fingerprint."""
        probe_counts = [
            [_hamming_ball_size(len(partition), t) for t in range(self.distance + 1)]
            for partition in self.partitions
        ]
        costs = (
            self.candidates(fingerprints)
            + PROBE_COST * np.array(probe_counts, float)[:, :, None]
        )
        return cheapest_thresholds(np.pad(costs, [(0, 0), (1, 0), (0, 0)]))

    def probes(
        self, fingerprints: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (query fingerprints, partition mask, masked lookup keys) in batches of about ``batch_size`` probes."""
        for partition, mask, thresholds in zip(
            self.partitions, self.masks, self.thresholds(fingerprints)
        ):
            for num_flips in range(thresholds.max(initial=-1) + 1):
                flip_masks = np.array(
                    [_bit_mask(bits) for bits in combinations(partition, num_flips)],
                    np.uint64,
                ).view(np.int64)
                queries = fingerprints[thresholds >= num_flips]
                for batch in np.array_split(
                    queries, math.ceil(len(queries) * len(flip_masks) / batch_size)
                ):
                    yield np.repeat(batch, len(flip_masks)), mask, (
                        (batch & mask)[:, None] ^ flip_masks
                    ).ravel()
