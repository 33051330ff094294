"""Reference implementations in dense NumPy and plain Python, used to validate the Spark jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np


class DenseGraph:
    """A graph with explicit ``W``, ``F`` and ``P`` matrices."""

    def __init__(self, rows: Iterable[tuple]) -> None:
        self.copies = Counter(tuple(row[:3]) for row in rows)
        self.terms = sorted({term for triple in self.copies for term in triple})
        term_index = {term: index for index, term in enumerate(self.terms)}
        incidence = np.zeros((len(self.copies), len(self.terms)))
        for row, triple in enumerate(self.copies):
            for term in triple:
                incidence[row, term_index[term]] += 1
        weighted = incidence.T * np.array(list(self.copies.values()))
        self.w = incidence / 3
        self.f = weighted / weighted.sum(axis=1, keepdims=True)
        self.p = self.f @ self.w

    def rank(
        self, damping: float = 0.85, max_steps: int = 1000
    ) -> tuple[dict[str, float], int]:
        n_triples, n = self.w.shape
        scores = np.full(n, n_triples / (n * (n_triples + n)))
        for step in range(1, max_steps + 1):
            prev_scores = scores
            scores = damping * (scores @ self.p) + (1 - damping) / n
            if np.linalg.norm(scores - prev_scores) <= 0.001:
                break
        return dict(zip(self.terms, scores.tolist())), step

    def limit(self, damping: float = 0.85) -> dict[str, float]:
        n = len(self.terms)
        scores = np.linalg.solve(
            np.eye(n) - damping * self.p.T, np.full(n, (1 - damping) / n)
        )
        return dict(zip(self.terms, scores.tolist()))

    def triple_scores(self) -> dict[tuple, float]:
        scores = np.array(list(self.rank()[0].values()))
        return dict(zip(self.copies, (scores @ self.f).tolist()))


def items_above_mean(scores: dict) -> set:
    mean = sum(scores.values()) / len(scores)
    return {item for item, score in scores.items() if score - mean > 1e-9 * abs(mean)}


def bfs_distances(edges: Iterable[tuple], start_nodes: Iterable) -> dict:
    adjacency = {}
    for source, target in edges:
        adjacency.setdefault(source, []).append(target)
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(distances)
    for node in queue:
        for target in adjacency.get(node, []):
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def connected_components(edges: list[tuple]) -> list[tuple]:
    symmetric_edges = edges + [(b, a) for a, b in edges]
    unvisited = {a for a, _ in symmetric_edges}
    rows = []
    while unvisited:
        members = bfs_distances(symmetric_edges, [next(iter(unvisited))]).keys()
        component_id = min(members, key=str.encode)
        rows += [(term, component_id, len(members)) for term in members]
        unvisited -= members
    return rows


def modularity(edges: Iterable[tuple], community_by_node: dict) -> float:
    unique_edges = {tuple(sorted(edge)) for edge in edges}
    n_internal = sum(
        community_by_node[a] == community_by_node[b] for a, b in unique_edges
    )
    volumes = Counter(community_by_node[node] for edge in unique_edges for node in edge)
    return n_internal / len(unique_edges) - sum(
        (volume / (2 * len(unique_edges))) ** 2 for volume in volumes.values()
    )


def apply_changes(rows: Iterable[tuple], changes: Iterable[tuple]) -> Counter:
    """Return each triple's count after applying changes in the ``triple_changes`` schema."""
    triple_counts = Counter(rows)
    valid_changes = [
        change
        for change in changes
        if change[3] in ("add", "delete") and None not in change[2:7]
    ]
    for change in sorted(valid_changes, key=lambda change: (change[2], change[0])):
        triple_counts[change[4:7]] = int(change[3] == "add")
    return +triple_counts
