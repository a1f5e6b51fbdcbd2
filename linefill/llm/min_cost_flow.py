"""Min-cost flow solver that fills source quotas from pools of documents that may belong to multiple sources."""

from collections import OrderedDict, defaultdict, deque
from collections.abc import Hashable, Iterable, Mapping
from itertools import pairwise

Source = Hashable
# The source memberships shared by all documents in a pool.
Pattern = tuple[Source, ...]
Arc = tuple[Pattern, Source]

# Number of cost increments per epoch. The marginal cost of a token rises as its pool is consumed.
STEPS_PER_EPOCH = 8


def solve_min_cost_flow(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict]:
    """Return the tokens each pattern allocates to each of its sources in a min-cost max-flow.

    A super-source connects to each pattern by parallel arcs with convex costs. Patterns connect to their sources by
    uncapacitated arcs, and each source connects to the sink with its quota as capacity. Only the parallel arcs have a
    cost, so the shortest augmenting path always starts with the cheapest arc that can still reach the sink. Successive
    shortest paths therefore reduces to enabling those arcs one cost step at a time and augmenting until saturated.
    """
    network = _FlowNetwork(capacities, quotas)
    used = dict.fromkeys(capacities, 0)
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pattern, capacity in capacities.items():
            while (available := capacity * step // STEPS_PER_EPOCH - used[pattern]) > 0:
                if not (path := network.path_to_unmet(pattern)):
                    break
                used[pattern] += network.augment(path, available)
    return network.given


class _FlowNetwork:
    """Flow state, where ``given`` holds the current flow from each pattern to each of its sources.

    The residual graph has only sources as nodes, so search cost is independent of the number of patterns.
    """

    def __init__(
        self, patterns: Iterable[Pattern], quotas: Mapping[Source, int]
    ) -> None:
        self.given = {pattern: dict.fromkeys(pattern, 0) for pattern in patterns}
        self._unmet = dict(quotas)
        # For each pair of sources, the patterns whose flow to the first can be rerouted to the second.
        self._movable = {source: defaultdict(OrderedDict) for source in quotas}
        # Unmet quotas only decrease, so a source that cannot reach one is blocked permanently.
        self._blocked: set[Source] = set()

    def path_to_unmet(self, start: Pattern) -> list[Arc]:
        """Find an augmenting path from ``start`` to a source with unmet quota, or return an empty list.

        Each pattern after the first currently has flow to the source of the preceding arc.
        """
        paths = {}
        queue = deque([([], dict.fromkeys(start, [start]))])
        while queue:
            path, out_edges = queue.popleft()
            for source, patterns in out_edges.items():
                if source in paths or source in self._blocked:
                    continue
                paths[source] = [*path, (next(iter(patterns)), source)]
                if self._unmet[source]:
                    return paths[source]
                queue.append((paths[source], self._movable[source]))
        self._blocked.update(paths)
        return []

    def augment(self, path: list[Arc], max_amount: int) -> int:
        """Push up to ``max_amount`` tokens along ``path`` and return the amount pushed."""
        reverse_arcs = [
            (pattern, source) for (_, source), (pattern, _) in pairwise(path)
        ]
        target = path[-1][1]
        amount = min(
            max_amount,
            self._unmet[target],
            *(self.given[pattern][source] for pattern, source in reverse_arcs),
        )
        for pattern, source in path:
            self._give(pattern, source, amount)
        for pattern, source in reverse_arcs:
            self._withdraw(pattern, source, amount)
        self._unmet[target] -= amount
        return amount

    def _give(self, pattern: Pattern, source: Source, amount: int) -> None:
        if not self.given[pattern][source]:
            for other in pattern:
                self._movable[source][other][pattern] = None
        self.given[pattern][source] += amount

    def _withdraw(self, pattern: Pattern, source: Source, amount: int) -> None:
        self.given[pattern][source] -= amount
        if not self.given[pattern][source]:
            out_edges = self._movable[source]
            for other in pattern:
                del out_edges[other][pattern]
                if not out_edges[other]:
                    del out_edges[other]
