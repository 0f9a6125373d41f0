"""Word shingle sets, similarity sketches, and exact Jaccard comparison within a tile of bounded size."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tracklake.llm.arrays import (
    MAX_KEY,
    RaggedArray,
    mix64,
    sizes_to_offsets,
    random_odd_uint64,
    ranges,
)
from tracklake.llm.texts import spaced_words


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's distinct 64-bit shingle hashes. A too-short text has one shingle, or none if it has no words."""
    words = spaced_words(texts)[0].hashes
    shingle_counts = np.where(
        words.sizes > 0, np.maximum(words.sizes - shingle_words + 1, 1), 0
    )
    starts = ranges(words.offsets[:-1], shingle_counts)
    text_ends = np.repeat(words.offsets[1:], shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(random_odd_uint64(2, shingle_words)):
        hashes += (
            np.where(
                starts + offset < text_ends,
                words.values.take(starts + offset, mode="clip"),
                0,
            )
            * multiplier
        )
    return RaggedArray(mix64(hashes), sizes_to_offsets(shingle_counts)).distinct()


def fingerprints(sets: RaggedArray) -> np.ndarray:
    """Return a 128-bit fingerprint for each set, as two int64 columns."""
    sums = [
        sets.totals(mix64(sets.values + seed).view(np.int64))
        for seed in random_odd_uint64(3, 2)
    ]
    return np.column_stack(sums)


def similarity_sketches(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) with ``size`` coordinates for each set.

    In pass ``i`` every element is hashed into a bin with a value between ``i`` and ``i + 1``, and each bin keeps its
    minimum. The first ``size`` passes choose bins at random; pass ``size + b`` assigns all elements to bin ``b``, so
    every coordinate gets filled. A set is skipped once its sketch is full, which takes one pass for a long text. Two
    sets match in a coordinate with probability equal to their Jaccard similarity, and the concentration bounds are at
    least as tight as for standard MinHash.
    """
    seeds = random_odd_uint64(4, 2 * size)
    sketches = np.full((len(sets), size), MAX_KEY, np.uint64)
    pending_rows = np.flatnonzero(sets.sizes)
    completed_passes = 0
    while len(pending_rows):
        passes = np.arange(completed_passes, min(2 * completed_passes + 1, 2 * size))
        pending_sets = sets.take(pending_rows)
        hashes = mix64(pending_sets.values + seeds[passes, None])
        bins = np.where(
            passes[:, None] < size,
            ((hashes >> 40) * size >> 24).view(np.int64),
            passes[:, None] - size,
        )
        values = passes[:, None].view(np.uint64) << 40 | hashes & ((1 << 40) - 1)
        np.minimum.at(
            sketches.ravel(),
            (np.repeat(pending_rows * size, pending_sets.sizes) + bins).ravel(),
            values.ravel(),
        )
        pending_rows = pending_rows[(sketches[pending_rows] == MAX_KEY).any(axis=1)]
        completed_passes = completed_passes + len(passes)
    return sketches


def band_keys(sets: RaggedArray, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Return one LSH key per band of ``rows_per_band`` sketch coordinates. Keys are not shared across bands."""
    coordinates = mix64(
        similarity_sketches(sets, num_bands * rows_per_band)
        + random_odd_uint64(5, num_bands * rows_per_band)
    )
    return (
        coordinates.reshape(len(sets), num_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )


def merged_groups(
    sets: RaggedArray, groups: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge groups whose sets meet the Jaccard ``threshold``, labelling each set with its merged group's minimum id.

    A graph traversal from each group compares only against unvisited sets, so n near duplicates take about n
    comparisons. Sets that share too few elements with other groups are pruned before any comparison.
    """
    encoded = RaggedArray(
        pa.array(sets.values).dictionary_encode().indices.to_numpy().astype(np.int64),
        sets.offsets,
    )
    sizes = sets.sizes
    group_of_value = np.repeat(groups, sets.sizes)
    representative_group = np.empty(len(encoded.values), groups.dtype)
    representative_group[encoded.values] = group_of_value
    element_mask = np.zeros(len(encoded.values), bool)
    element_mask[
        encoded.values[representative_group[encoded.values] != group_of_value]
    ] = True
    cross_group_counts = encoded.totals(element_mask[encoded.values])
    element_mask[:] = False

    def meets_threshold(intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return intersection * threshold.denominator >= union * threshold.numerator

    def find_similar_rows(row: int, candidates: np.ndarray) -> np.ndarray:
        max_intersection = np.minimum(
            cross_group_counts[candidates], cross_group_counts[row]
        )
        candidates = candidates[
            meets_threshold(
                max_intersection, sizes[candidates] + sizes[row] - max_intersection
            )
        ]
        if not len(candidates):
            return candidates
        candidate_sets = encoded.take(candidates)
        element_mask[encoded[row]] = True
        intersection = candidate_sets.totals(element_mask[candidate_sets.values])
        element_mask[encoded[row]] = False
        return candidates[
            meets_threshold(intersection, sizes[candidates] + sizes[row] - intersection)
        ]

    merged = groups.copy()
    unvisited = np.flatnonzero(meets_threshold(cross_group_counts, sizes))
    frontier: list[int] = []
    while len(unvisited):
        if frontier:
            reached_groups = groups[find_similar_rows(frontier.pop(), unvisited)]
        else:
            reached_groups = root = groups[unvisited].min(keepdims=True)
        if len(reached_groups):
            merge_mask = np.isin(groups, reached_groups)
            merged[merge_mask] = root
            frontier += unvisited[merge_mask[unvisited]].tolist()
            unvisited = unvisited[~merge_mask[unvisited]]
    return merged
