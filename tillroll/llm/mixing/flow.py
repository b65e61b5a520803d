"""Allocate tokens from document groups to sources, using only aggregated totals."""

from collections import deque
from collections.abc import Mapping

type Source = str | None
type Pattern = tuple[Source, ...]

_COST_STEPS_PER_EPOCH = 16


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size.

    Any excess is redistributed by weight among the uncapped sources. A source without a weight
    gets a target of zero.
    """
    targets = dict.fromkeys(sizes, 0.0)
    uncapped = [source for source in sizes if weights.get(source, 0) > 0]
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: total * weights[source] / total_weight for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not capped:
            break
        targets |= {source: float(max_epochs * sizes[source]) for source in capped}
        total -= sum(targets[source] for source in capped)
        uncapped = [source for source in uncapped if source not in capped]
    return targets


def min_cost_flow(
    capacities: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Fill the source quotas as far as possible while minimizing repetition.

    A pattern is a set of sources, and its capacity is the total size of the documents that belong
    to exactly that set. It can supply up to `max_epochs` times its capacity. The cost per token
    rises with the epochs already used: a convex, piecewise linear cost with 16 steps per epoch.

    Solves min-cost flow by successive shortest paths. Only arcs into patterns have a cost, so a
    path costs the same as its first arc, and paths are found by enabling those arcs in cost order.
    """
    network = _FlowNetwork(capacities, quotas)
    for step in range(1, max_epochs * _COST_STEPS_PER_EPOCH + 1):
        for pattern, capacity in capacities.items():
            flow_limit = capacity * step // _COST_STEPS_PER_EPOCH
            network.push(pattern, flow_limit - sum(network.flow[pattern].values()))
    return network.flow


class _FlowNetwork:
    """The current flow from patterns to sources, and each source's unmet demand."""

    def __init__(self, patterns: Mapping[Pattern, int], quotas: Mapping[Source, int]):
        self.flow = {pattern: dict.fromkeys(pattern, 0) for pattern in patterns}
        self._suppliers: dict[Source, list[Pattern]] = {}
        for pattern in patterns:
            for source in pattern:
                self._suppliers.setdefault(source, []).append(pattern)
        self._lacking = {source: quotas.get(source, 0) for source in self._suppliers}
        self._dead_ends: set[Source] = set()

    def push(self, pattern: Pattern, tokens: int) -> None:
        """Push up to `tokens` of additional flow from `pattern`, rerouting others as needed."""
        while tokens and (path := self._augmenting_path(pattern)):
            start, reroutes, end = path
            residual_capacities = (
                self.flow[supplier][from_source]
                for supplier, from_source, _ in reroutes
            )
            bottleneck = min(tokens, self._lacking[end], *residual_capacities)
            self.flow[pattern][start] += bottleneck
            for supplier, from_source, to_source in reroutes:
                self.flow[supplier][from_source] -= bottleneck
                self.flow[supplier][to_source] += bottleneck
            self._lacking[end] -= bottleneck
            tokens -= bottleneck

    def _augmenting_path(self, pattern: Pattern) -> tuple[Source, list, Source] | None:
        """Find a path to a source with unmet demand using breadth-first search.

        Returns the start source, the (pattern, from, to) reroutes and the end source, or None if
        there is no such path.
        """
        queue = deque(
            (source, [], source) for source in pattern if source not in self._dead_ends
        )
        visited = set(pattern)
        while queue:
            start, reroutes, source = path = queue.popleft()
            if self._lacking[source]:
                return path
            for supplier in self._suppliers[source]:
                for next_source in supplier if self.flow[supplier][source] else ():
                    if (
                        next_source not in visited
                        and next_source not in self._dead_ends
                    ):
                        visited.add(next_source)
                        queue.append(
                            (
                                start,
                                [*reroutes, (supplier, source, next_source)],
                                next_source,
                            )
                        )
        self._dead_ends |= visited
        return None
