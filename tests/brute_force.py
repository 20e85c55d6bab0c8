"""Brute-force reference implementations used to verify the Spark graph algorithms."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import pyarrow.parquet as pq

from repostnet.sources.tables import table_path


def key(name: str | None) -> str:
    return (name or "").lower().replace(" ", "")


def records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def read_links(data_dir: str, table: str = "relations") -> list[tuple[str, str, int]]:
    """Return (head key, tail key, count) for every row where both keys are non-empty."""
    rows = records(data_dir, table)
    links = (
        (key(row["head_name"]), key(row["tail_name"]), row["cnt"] or 0) for row in rows
    )
    return [link for link in links if link[0] and link[1]]


def vertices(links: Iterable[tuple]) -> set:
    return {vertex for link in links for vertex in link[:2]}


def successors(links: Iterable[tuple]) -> dict:
    """Map each vertex to its set of successors, ignoring self-loops."""
    adjacency = defaultdict(set)
    for head, tail, *_ in links:
        if head != tail:
            adjacency[head].add(tail)
    return adjacency


def reversed_links(links: Iterable[tuple]) -> list[tuple]:
    return [(tail, head, *rest) for head, tail, *rest in links]


def reachable(source, adjacency: dict, max_hops: float = float("inf")) -> set:
    visited, frontier, hops = {source}, {source}, 0
    while frontier and hops < max_hops:
        frontier = set().union(*(adjacency[vertex] for vertex in frontier)) - visited
        visited |= frontier
        hops += 1
    return visited


def nearest(sources: list, adjacency: dict) -> dict:
    """Map each reachable vertex to (hops, nearest source). Ties go to the earlier source."""
    result = {}
    for source in sources:
        visited, frontier, hops = {source}, {source}, 0
        while frontier:
            improved = [v for v in frontier if v not in result or hops < result[v][0]]
            result.update(dict.fromkeys(improved, (hops, source)))
            frontier = (
                set().union(*(adjacency[vertex] for vertex in frontier)) - visited
            )
            visited |= frontier
            hops += 1
    return result


def strong_components(links: list[tuple]) -> list[tuple]:
    """Return strongly connected components as sorted (vertex, smallest member, size) tuples."""
    forward = successors(links)
    backward = successors(reversed_links(links))
    assignments = {}
    for vertex in sorted(vertices(links)):
        if vertex not in assignments:
            component = reachable(vertex, forward) & reachable(vertex, backward)
            assignments.update(
                {member: (member, vertex, len(component)) for member in component}
            )
    return sorted(assignments.values())


def components(links: list[tuple]) -> list[tuple]:
    """Return weakly connected components as sorted (vertex, smallest member, size) tuples."""
    return strong_components([*links, *reversed_links(links)])


def pair_weights(links: Iterable[tuple]) -> dict:
    weights = defaultdict(int)
    for head, tail, count in links:
        if head != tail:
            weights[min(head, tail), max(head, tail)] += count
    return weights


def spanning_forest(links: list[tuple]) -> list[tuple]:
    """Return the maximum spanning forest as sorted (a, b, weight), using Kruskal's algorithm."""
    tree_by_vertex = {vertex: {vertex} for vertex in vertices(links)}
    forest = []
    for (a, b), weight in sorted(
        pair_weights(links).items(), key=lambda edge: (-edge[1], edge[0])
    ):
        if tree_by_vertex[a] is not tree_by_vertex[b]:
            forest.append((a, b, weight))
            smaller, larger = sorted([tree_by_vertex[a], tree_by_vertex[b]], key=len)
            larger |= smaller
            tree_by_vertex.update(dict.fromkeys(smaller, larger))
    return sorted(forest)


def bridges(links: list[tuple]) -> list[tuple]:
    """Return bridges as sorted (a, b, weight, component label, a's side size, b's side size).

    Each spanning forest edge is tested with a bidirectional search that excludes that edge.
    """
    adjacency = successors([*links, *reversed_links(links)])
    component_by_vertex = {
        vertex: (label, size) for vertex, label, size in components(links)
    }
    bridge_edges = []
    for a, b, weight in spanning_forest(links):
        visited, frontiers = [{a}, {b}], [[a], [b]]
        while all(frontiers) and visited[0].isdisjoint(visited[1]):
            side = min(
                (0, 1), key=lambda i: len(visited[i]) + len(adjacency[frontiers[i][0]])
            )
            vertex = frontiers[side].pop(0)
            unvisited = {
                v for v in adjacency[vertex] if {vertex, v} != {a, b}
            } - visited[side]
            visited[side] |= unvisited
            frontiers[side] += unvisited
        if visited[0].isdisjoint(visited[1]):
            label, size = component_by_vertex[a]
            n_side_a = size - len(visited[1]) if frontiers[0] else len(visited[0])
            bridge_edges.append((a, b, weight, label, n_side_a, size - n_side_a))
    return bridge_edges


def similar_pairs(links: list[tuple]) -> list[tuple]:
    """Return sorted (a, b, shared count, Jaccard similarity) for heads with similar target sets.

    Both heads must have at least 5 targets, and the similarity must be at least 0.7.
    """
    targets = {
        head: tails for head, tails in successors(links).items() if len(tails) >= 5
    }
    pairs = []
    for a, b in combinations(sorted(targets), 2):
        n_shared = len(targets[a] & targets[b])
        n_union = len(targets[a] | targets[b])
        if 10 * n_shared >= 7 * n_union:
            pairs.append((a, b, n_shared, n_shared / n_union))
    return pairs


def modularity(weights: dict, community_by_vertex: dict) -> float:
    """Return the fraction of edge weight within communities minus that expected by chance."""
    total_volume = 2 * sum(weights.values())
    internal, volumes = 0, Counter()
    for (a, b), weight in weights.items():
        internal += 2 * weight * (community_by_vertex[a] == community_by_vertex[b])
        volumes[community_by_vertex[a]] += weight
        volumes[community_by_vertex[b]] += weight
    return internal / total_volume - sum(
        (vol / total_volume) ** 2 for vol in volumes.values()
    )


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def area_under_roc(positives: list[float], negatives: list[float]) -> float:
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / len(positives) / len(negatives)
