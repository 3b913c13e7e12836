"""Plan byte transfers from old shards to new shards as a minimum-cost flow problem.

When all moves cost the same, they are routed through a single hub node. The graph then has a few edges per shard
instead of one per pair of shards, so planning time and memory are linear in the number of shards.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from math import inf
from typing import NamedTuple

import numpy as np

# Ids of the non-shard nodes: source, sink and hub.
_START, _END, _HUB = -1, -2, -3


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes of documents from an old shard to a new shard."""

    source: int
    target: int
    size: int


def min_cost_flow(
    sizes: Sequence[int], capacities: Sequence[int], costs: np.ndarray | None = None
) -> list[Transfer]:
    """Return the minimum-cost transfers that fit ``sizes`` into ``capacities``, including bytes that stay in place.

    ``costs[i, j]`` is the non-negative integer cost per byte moved from ``i`` to ``j``. Without ``costs``, staying in
    place is free and every move costs 1; shards with the most free capacity are filled first so that few change.
    """
    sizes, capacities = list(map(int, sizes)), list(map(int, capacities))
    if sum(sizes) > sum(capacities):
        raise ValueError(
            f"{sum(sizes)} bytes do not fit into a capacity of {sum(capacities)}"
        )
    graph = _ResidualGraph()
    n_old = len(sizes)
    n_new = len(capacities)
    for source, size in enumerate(sizes):
        graph.connect(_START, source, size, 0)
    for target, capacity in enumerate(capacities):
        graph.connect(n_old + target, _END, capacity, 0)

    in_place_costs = (((shard, shard), 0) for shard in range(min(n_old, n_new)))
    direct_edges = {
        (source, target): graph.connect(
            source, n_old + target, sizes[source], int(cost)
        )
        for (source, target), cost in (
            in_place_costs if costs is None else np.ndenumerate(costs)
        )
    }
    hub_in_edges, hub_out_edges = {}, {}
    if costs is None:
        padded_sizes = sizes + [0] * n_new
        targets_by_free_capacity = sorted(
            range(n_new), key=lambda target: padded_sizes[target] - capacities[target]
        )
        hub_in_edges = {
            source: graph.connect(source, _HUB, size, 1)
            for source, size in enumerate(sizes)
        }
        hub_out_edges = {
            target: graph.connect(_HUB, n_old + target, capacities[target], 0)
            for target in targets_by_free_capacity
        }

    graph.saturate()
    direct_transfers = [
        Transfer(*route, size) for route, size in graph.carried(direct_edges)
    ]
    return sorted(
        [
            *direct_transfers,
            *_match_hub_transfers(
                graph.carried(hub_in_edges), graph.carried(hub_out_edges)
            ),
        ]
    )


def _match_hub_transfers(
    inflows: Iterator[tuple[int, int]], outflows: Iterator[tuple[int, int]]
) -> Iterator[Transfer]:
    """Pair the hub's inflows with its outflows to yield shard-to-shard transfers. Their totals must be equal."""
    demand = 0
    for source, supply in inflows:
        while supply:
            if not demand:
                target, demand = next(outflows)
            size = min(supply, demand)
            yield Transfer(source, target, size)
            supply, demand = supply - size, demand - size


class _ResidualGraph:
    """Indexed edges and their residual capacities. Edge ``e ^ 1`` is the reverse of ``e``, with negated cost."""

    def __init__(self) -> None:
        self.leaving: dict[int, list[int]] = defaultdict(list)
        self.heads: list[int] = []
        self.room: list[int] = []
        self.costs: list[int] = []

    def connect(self, tail: int, head: int, capacity: int, cost: int) -> int:
        """Add an edge and its reverse, and return the index of the forward edge."""
        edge = len(self.heads)
        self.leaving[tail].append(edge)
        self.leaving[head].append(edge ^ 1)
        self.heads += head, tail
        self.room += capacity, 0
        self.costs += cost, -cost
        return edge

    def carried(self, edges: dict) -> Iterator[tuple]:
        """Yield (key, flow) for each entry of ``edges`` with non-zero flow."""
        return (
            (key, self.room[edge ^ 1])
            for key, edge in edges.items()
            if self.room[edge ^ 1]
        )

    def saturate(self) -> None:
        """Push the maximum flow from source to sink, saturating all shortest augmenting paths in each phase."""
        while _END in (distances := self._distances()):
            self._fill_cheapest_paths(distances)

    def _length(self, edge: int) -> int:
        """Return the scaled edge cost plus a small per-hop penalty, which keeps shortest paths acyclic."""
        return self.costs[edge] * len(self.heads) + 1

    def _distances(self) -> dict[int, int]:
        """Return the shortest distance to each node reachable in the residual graph, using Bellman-Ford."""
        distances = {_START: 0}
        queue = deque([(_START, 0)])
        while queue:
            node, distance = queue.popleft()
            if distance > distances[node]:
                continue
            for edge in self.leaving[node]:
                head = self.heads[edge]
                new_distance = distance + self._length(edge)
                if self.room[edge] and new_distance < distances.get(head, inf):
                    distances[head] = new_distance
                    queue.append((head, new_distance))
        return distances

    def _fill_cheapest_paths(self, distances: dict[int, int]) -> None:
        """Push a blocking flow along shortest paths by DFS, never revisiting saturated or dead-end edges."""
        edge_cursors: dict[int, int] = defaultdict(int)
        path: list[int] = []
        while edge_cursors[_START] < len(self.leaving[_START]):
            node = self.heads[path[-1]] if path else _START
            if node == _END:
                bottleneck = min(self.room[edge] for edge in path)
                for edge in path:
                    self.room[edge] -= bottleneck
                    self.room[edge ^ 1] += bottleneck
                path.clear()
            elif edge_cursors[node] == len(self.leaving[node]):
                edge_cursors[self.heads[path.pop() ^ 1]] += 1
            else:
                edge = self.leaving[node][edge_cursors[node]]
                if (
                    self.room[edge]
                    and distances[node] + self._length(edge)
                    == distances[self.heads[edge]]
                ):
                    path.append(edge)
                else:
                    edge_cursors[node] += 1
