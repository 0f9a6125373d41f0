"""A reduced, ordered decision diagram that maps sets of failed filters to counts and is reordered by level swaps."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from weakref import WeakValueDictionary

Counts = tuple[int, ...]


@dataclass(frozen=True, eq=False)
class DiagramNode:
    """A decision node that tests one ``variable``, or a leaf if ``variable`` is None.

    ``weight`` is the sum, over all masks, of the counts reached from this node. It is independent of the node's level,
    so it stays valid after swaps. Once ``d`` variables are assigned, the remaining masks sum to ``weight >> d``.
    """

    variable: int | None
    weight: Counts
    passed: DiagramNode | None = None
    failed: DiagramNode | None = None

    def branches(self, variable: int) -> tuple[DiagramNode, DiagramNode]:
        """Return the pass and fail branches for ``variable``. Both are this node if the test was omitted as redundant."""
        return (self.passed, self.failed) if self.variable == variable else (self, self)

    def counts(self, depth: int) -> Counts:
        return tuple(weight >> depth for weight in self.weight)


class DecisionDiagram:
    """Maps each ``num_variables``-bit mask (bit ``v`` is set if ``v`` fails) to its counts, defaulting to zeros."""

    def __init__(self, num_variables: int, counts: Mapping[int, Counts]):
        self.order = list(range(num_variables))
        self._unique: WeakValueDictionary[tuple, DiagramNode] = WeakValueDictionary()
        zeros = tuple(0 for _ in next(iter(counts.values())))
        nodes = [
            self._leaf(counts.get(mask, zeros)) for mask in range(1 << num_variables)
        ]
        for variable in reversed(self.order):
            nodes = [
                self._test(variable, *pair)
                for pair in zip(nodes[: 1 << variable], nodes[1 << variable :])
            ]
        (self.root,) = nodes

    def swap(self, level: int) -> None:
        """Swap the variables at ``level`` and the level below it. Deeper nodes are reused unchanged."""
        upper, lower = self.order[level : level + 2]
        variables_above = self.order[:level]

        @cache
        def rebuild(node: DiagramNode) -> DiagramNode:
            if node.variable in variables_above:
                return self._test(
                    node.variable, rebuild(node.passed), rebuild(node.failed)
                )
            if node.variable != upper:
                return node
            cofactors = zip(node.passed.branches(lower), node.failed.branches(lower))
            return self._test(lower, *[self._test(upper, *pair) for pair in cofactors])

        self.root = rebuild(self.root)
        self.order[level : level + 2] = lower, upper

    def all_orders(self) -> Iterator[tuple[int, ...]]:
        """Yield every variable order, reordering the diagram in place with one swap per step."""
        yield tuple(self.order)
        for level in plain_changes(len(self.order)):
            self.swap(level)
            yield tuple(self.order)

    def all_pass_path(self) -> Iterator[tuple[int, Counts, Counts]]:
        """Yield each level's variable, the counts that have passed so far, and the counts that first fail there."""
        node = self.root
        for depth, variable in enumerate(self.order, 1):
            node, failed = node.branches(variable)
            yield variable, node.counts(depth), failed.counts(depth)

    def counts_of(self, mask: int) -> Counts:
        node = self.root
        while node.variable is not None:
            node = node.failed if mask >> node.variable & 1 else node.passed
        return node.counts(len(self.order))

    def _leaf(self, counts: Counts) -> DiagramNode:
        return self._unique.setdefault(
            (None, counts),
            DiagramNode(None, tuple(count << len(self.order) for count in counts)),
        )

    def _test(
        self, variable: int, passed: DiagramNode, failed: DiagramNode
    ) -> DiagramNode:
        if passed is failed:
            return passed
        weight = tuple((a + b) // 2 for a, b in zip(passed.weight, failed.weight))
        return self._unique.setdefault(
            (variable, passed, failed), DiagramNode(variable, weight, passed, failed)
        )


def plain_changes(size: int) -> list[int]:
    """Return the positions of the adjacent swaps that enumerate all permutations (Steinhaus-Johnson-Trotter).

    The last element sweeps back and forth. Between sweeps, the remaining elements advance by one swap of their own.
    """
    if size < 2:
        return []
    sweep = list(reversed(range(size - 1)))
    positions = sweep.copy()
    for step, position in enumerate(plain_changes(size - 1)):
        last_at_front = step % 2 == 0
        sweep.reverse()
        positions += [position + last_at_front, *sweep]
    return positions
