"""Executor-side tile scoring: compute scores in batches and keep the top k hits per query."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracklake.session import ship_with_tasks

ship_with_tasks(__name__)

# Cosine similarities are ranked at this many decimals so that floating-point error does not break ties.
RANK_DECIMALS = 12
# Number of scores a task holds in memory at a time.
SCORE_BATCH_SIZE = 1 << 21

_TIE_TOLERANCE = 2 * 10.0**-RANK_DECIMALS
_GROUPS_PER_HIT = 32
# An element shared by at least this fraction of a tile's pairs is cheaper to score as a dense matrix column.
# The number of such columns is capped.
_DENSE_MIN_FRACTION = 1 / 256
_MAX_DENSE_ELEMENTS = 256

# Query rows, candidate columns and scores, sorted by row and column. A superset of each query's top-k pairs.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]
Contenders = Iterator[Pairs]


def make_top_k_scorer(
    score_candidates: Callable[
        [pa.Array, pa.Array, np.ndarray, np.ndarray], Contenders
    ],
    decimals: int,
):
    """Build a tile function that returns each query's top ``wanted`` IDs. Hits below its ``floor`` may be omitted.

    ``score_candidates`` takes the query values, the candidate values ordered by their lowest ID, and the queries'
    ``wanted`` and ``floor``. Scores are rounded to ``decimals`` before comparison, and ties are broken by lowest ID.
    """

    def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if (np.diff(queries["wanted"].to_numpy()) < 0).any():
            queries = queries.sort_by("wanted")
        candidates = candidates.take(
            pc.sort_indices(pc.list_element(candidates["ids"], 0))
        )
        values = [table["value"].combine_chunks() for table in (queries, candidates)]
        wanted = queries["wanted"].to_numpy()
        ids = pc.list_flatten(candidates["ids"]).to_numpy()
        id_counts = list_lengths(candidates["ids"])
        id_offsets = np.cumsum(id_counts) - id_counts
        batch_results = []
        for row, column, score in score_candidates(
            *values, wanted, queries["floor"].to_numpy()
        ):
            score = np.round(score, decimals) + 0.0
            by_score = np.lexsort((-score, row))
            column, score = column[by_score], score[by_score]
            take_counts = np.clip(
                wanted[row] - _count_dominating_ids(row, score, id_counts[column]),
                0,
                id_counts[column],
            )
            row = np.repeat(row, take_counts)
            score = np.repeat(score, take_counts)
            item_id = ids[spans(id_offsets[column], take_counts)]
            top_indices = np.lexsort((item_id, -score, row))[
                np.arange(len(row)) - np.searchsorted(row, row) < wanted[row]
            ]
            batch_results.append(
                (row[top_indices], item_id[top_indices], score[top_indices])
            )
        row, item_id, score = (np.concatenate(part) for part in zip(*batch_results))
        hits = pa.StructArray.from_arrays([-score, item_id], ["cost", "item_id"])
        hits_per_query = as_lists(np.bincount(row, minlength=len(wanted)), hits)
        return pa.table(
            {"key": queries["key"], "wanted": wanted, "hits": hits_per_query}
        )

    return score_tile


class Shortlists:
    """Track the top ``wanted`` hits for each query in a task, and the minimum score (``floor``) for a new hit."""

    def __init__(self, wanted: np.ndarray, floor: np.ndarray):
        self._wanted = wanted
        self.floor = floor.astype(np.float64)
        self._parts = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
        self._waiting = 0

    def add(self, row: np.ndarray, cost: np.ndarray, item_id: np.ndarray) -> None:
        self._parts.append((row, cost, item_id))
        self._waiting += len(row)
        if 2 * self._waiting > len(self._parts[0][0]):
            self._cut()

    def hits(self) -> pa.Array:
        row, cost, item_id = self._cut()
        hits = pa.StructArray.from_arrays([cost, item_id], ["cost", "item_id"])
        return as_lists(np.bincount(row, minlength=len(self._wanted)), hits)

    def _cut(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, cost, item_id = (np.concatenate(part) for part in zip(*self._parts))
        order = np.lexsort((item_id, cost, row))
        counts = np.bincount(row, minlength=len(self._wanted))
        starts = np.cumsum(counts) - counts
        is_full = counts >= np.maximum(self._wanted, 1)
        self.floor[is_full] = np.maximum(
            self.floor[is_full], -cost[order[(starts + self._wanted - 1)[is_full]]]
        )
        top_indices = order[spans(starts, np.minimum(counts, self._wanted))]
        self._parts, self._waiting = [
            (row[top_indices], cost[top_indices], item_id[top_indices])
        ], 0
        return self._parts[0]


def select_top_candidates(
    scores: np.ndarray, batch: slice, wanted: np.ndarray, floor: np.ndarray
) -> Pairs:
    """Select the pairs that could rank in the top k from the full score matrix of a batch of queries."""
    row, column = indices_at_least(
        scores,
        np.maximum(kth_best_lower_bound(scores, wanted[batch].max()), floor[batch])
        - _TIE_TOLERANCE,
    )
    return row + batch.start, column, scores[row, column]


def kth_best_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's k-th highest score: the k-th highest of its column-group maxima."""
    num_rows, num_columns = scores.shape
    group_size = max(1, num_columns // (_GROUPS_PER_HIT * k))
    group_maxima = (
        scores[:, : num_columns - num_columns % group_size]
        .reshape(num_rows, group_size, -1)
        .max(axis=1)
    )
    kth_index = max(group_maxima.shape[1] - k, 0)
    return np.partition(group_maxima, kth_index, axis=1)[:, kth_index]


def indices_at_least(
    scores: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the scores at or above their row's threshold."""
    return np.divmod(
        np.flatnonzero(scores >= thresholds.astype(scores.dtype)[:, None]),
        scores.shape[1],
    )


def _count_dominating_ids(
    row: np.ndarray, score: np.ndarray, id_counts: np.ndarray
) -> np.ndarray:
    """Count the IDs that outrank all of an entry's IDs: those with a higher score, plus the first of each earlier tie."""
    index = np.arange(len(row))
    is_tie_start = np.ones(len(row), dtype=bool)
    is_tie_start[1:] = (row[1:] != row[:-1]) | (score[1:] != score[:-1])
    tie_start = np.maximum.accumulate(np.where(is_tie_start, index, 0))
    id_offsets = np.cumsum(id_counts) - id_counts
    return (
        id_offsets[tie_start]
        - id_offsets[np.searchsorted(row, row)]
        + index
        - tie_start
    )


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def as_lists(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class SharedElements:
    """Compute dot products between a tile's queries and candidates, given as lists of optionally weighted elements.

    The most frequently shared elements use dense matrix multiplication; all others use an inverted index.
    """

    def __init__(self, queries: pa.Array, candidates: pa.Array):
        self._width = len(candidates)
        (query_rows, query_elements, query_weights), (
            candidate_rows,
            candidate_elements,
            candidate_weights,
        ) = _entries(queries), _entries(candidates)
        encoded = pa.concat_arrays(
            [query_elements, candidate_elements]
        ).dictionary_encode()
        query_elements, candidate_elements = np.split(
            encoded.indices.to_numpy(), [len(query_elements)]
        )
        query_counts, candidate_counts = (
            np.bincount(codes, minlength=len(encoded.dictionary))
            for codes in (query_elements, candidate_elements)
        )

        pair_counts = query_counts * candidate_counts
        dense_elements = np.argsort(-pair_counts)[
            : min(
                _MAX_DENSE_ELEMENTS,
                (pair_counts >= _DENSE_MIN_FRACTION * len(queries) * self._width).sum(),
            )
        ]
        # Map all other elements to one dummy column, which is dropped below.
        dense_index = np.full(len(pair_counts), len(dense_elements))
        dense_index[dense_elements] = np.arange(len(dense_elements))
        left = np.zeros((len(queries), len(dense_elements) + 1), query_weights.dtype)
        right = np.zeros((len(dense_elements) + 1, self._width), query_weights.dtype)
        (
            left[query_rows, dense_index[query_elements]],
            right[dense_index[candidate_elements], candidate_rows],
        ) = (query_weights, candidate_weights)
        self._left, self._right = left[:, :-1], right[:-1]

        by_element = np.argsort(candidate_elements)
        self._holders = candidate_rows[by_element]
        self._held_weights = candidate_weights[by_element]
        self._askers = query_rows
        self._weights = query_weights
        self._starts = (np.cumsum(candidate_counts) - candidate_counts)[query_elements]
        self._lengths = np.where(
            dense_index == len(dense_elements), candidate_counts, 0
        )[query_elements]
        self.work = (
            np.bincount(query_rows, self._lengths, minlength=len(queries)) + self._width
        )

    def products(self, batch: slice) -> np.ndarray:
        """Return the dot product matrix, with one row per query in the batch and one column per candidate."""
        entry_slice = slice(*np.searchsorted(self._askers, [batch.start, batch.stop]))
        lengths = self._lengths[entry_slice]
        postings = spans(self._starts[entry_slice], lengths)
        flat_indices = (
            np.repeat((self._askers[entry_slice] - batch.start) * self._width, lengths)
            + self._holders[postings]
        )
        products = self._left[batch] @ self._right
        np.add.at(
            products.reshape(-1),
            flat_indices,
            np.repeat(self._weights[entry_slice], lengths)
            * self._held_weights[postings],
        )
        return products


def _entries(lists: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each entry's row, element and weight. Unweighted elements get weight 1, which sums exactly in float32."""
    rows = np.repeat(np.arange(len(lists)), list_lengths(lists))
    entries = lists.flatten()
    if pa.types.is_struct(entries.type):
        return rows, entries.field("element"), entries.field("weight").to_numpy()
    return rows, entries, np.ones(len(rows), np.float32)


def batch_by_cost(row_costs: np.ndarray) -> Iterator[slice]:
    """Split the rows into consecutive slices with a total cost of about ``SCORE_BATCH_SIZE`` each."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(row_costs) // SCORE_BATCH_SIZE, prepend=-1)
    ).tolist()
    return (
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(row_costs)])
    )
