"""Minimum-cost flow from sources to capacity-limited sinks (the transportation problem)."""

import numpy as np


def solve_min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the integer flow from each source to each sink, for unit `costs[source, sink]` >= 0.

    Zero-cost edges are filled first. The remaining supply is routed by successive shortest paths,
    which may reroute existing flow through residual edges.
    """
    supplies, capacities = np.array(supplies, np.int64), np.array(capacities, np.int64)
    if supplies.sum() > capacities.sum() or (costs < 0).any():
        raise ValueError(
            "the places need room for all supplies, at costs of zero or more"
        )
    flow = np.zeros(costs.shape, np.int64)

    def augment(sources: list[int], sinks: list[int]) -> None:
        """Push flow along a path. Each source after the first diverts it from the previous sink."""
        bottleneck = min(
            supplies[sources[0]], capacities[sinks[-1]], *flow[sources[1:], sinks[:-1]]
        )
        flow[sources, sinks] += bottleneck
        flow[sources[1:], sinks[:-1]] -= bottleneck
        supplies[sources[0]] -= bottleneck
        capacities[sinks[-1]] -= bottleneck

    for source, sink in zip(*np.nonzero(costs == 0)):
        augment([source], [sink])
    while supplies.any():
        augment(*_shortest_path(supplies > 0, capacities > 0, costs, flow))
    return flow


def _shortest_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    costs: np.ndarray,
    flow: np.ndarray,
) -> tuple[list[int], list[int]]:
    """Return the sources and sinks on a minimum-cost augmenting path (Bellman-Ford)."""
    source_dist = np.where(has_supply, 0.0, np.inf)
    sink_dist = np.full(len(has_capacity), np.inf)
    source_pred = np.full(len(has_supply), -1)
    sink_pred = np.full(len(has_capacity), -1)
    reverse_costs = np.where(flow > 0, -costs, np.inf).T
    while _relax(source_dist, costs, sink_dist, sink_pred):
        _relax(sink_dist, reverse_costs, source_dist, source_pred)
    sources, sinks = [], []
    sink = np.where(has_capacity, sink_dist, np.inf).argmin()
    while sink >= 0:
        sinks.insert(0, sink)
        sources.insert(0, sink_pred[sink])
        sink = source_pred[sources[0]]
    return sources, sinks


def _relax(
    from_dist: np.ndarray, costs: np.ndarray, to_dist: np.ndarray, pred: np.ndarray
) -> bool:
    new_dist = from_dist[:, None] + costs
    improved = new_dist.min(axis=0) < to_dist - 1e-9
    to_dist[improved], pred[improved] = new_dist[:, improved].min(axis=0), new_dist[
        :, improved
    ].argmin(axis=0)
    return improved.any()
