"""Data mix optimisation: compute per-source token targets and fill them with a min-cost flow."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining * positive_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def min_cost_max_flow(
    supply: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the number of tokens each pattern supplies to each of its sources in a min-cost maximum flow.

    A pattern has one arc per epoch, with its size as the capacity, and each epoch costs more than the last.
    All other arcs have zero cost, so a path's cost is that of its first arc, and successive shortest paths
    reduces to exhausting one epoch's augmenting paths before starting the next. The result is
    therefore optimal for any convex repetition cost.
    """
    unmet_demand = Counter(quotas)
    inflow: dict[Source, Counter[Pattern]] = defaultdict(Counter)
    exhausted: set[Source] = set()
    for _ in range(max_epochs):
        for pattern, residual in supply.items():
            while residual and (
                path := _find_augmenting_path(pattern, unmet_demand, inflow, exhausted)
            ):
                reverse_arcs = [
                    (supplier, source)
                    for (supplier, _), (_, source) in zip(path, path[1:])
                ]
                bottleneck = min(
                    residual,
                    unmet_demand[path[0][1]],
                    *(inflow[source][supplier] for supplier, source in reverse_arcs),
                )
                for supplier, source in path:
                    inflow[source][supplier] += bottleneck
                for supplier, source in reverse_arcs:
                    inflow[source][supplier] -= bottleneck
                unmet_demand[path[0][1]] -= bottleneck
                residual -= bottleneck
    return {
        pattern: {
            source: inflow[source][pattern]
            for source in pattern
            if inflow[source][pattern]
        }
        for pattern in supply
    }


def _find_augmenting_path(
    start: Pattern,
    unmet_demand: Counter[Source],
    inflow: Mapping[Source, Counter[Pattern]],
    exhausted: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Return the (supplier, source) arcs from a source with unmet demand back to `start`, or an empty list.

    Sources with no path to unmet demand can never regain one, so they are added to `exhausted`.
    """
    predecessors: dict[Source, tuple] = {
        source: (start,) for source in start if source not in exhausted
    }
    queue = deque(predecessors)
    while queue:
        source = queue.popleft()
        if unmet_demand[source]:
            path = [(predecessors[source][0], source)]
            while len(predecessors[source]) > 1:
                source = predecessors[source][1]
                path.append((predecessors[source][0], source))
            return path
        for supplier in +inflow[source]:
            for next_source in supplier:
                if next_source not in predecessors and next_source not in exhausted:
                    predecessors[next_source] = (supplier, source)
                    queue.append(next_source)
    exhausted.update(predecessors)
    return []
