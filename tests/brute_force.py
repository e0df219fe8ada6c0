"""Naive single-process reference implementations of algorithms that SQL cannot express."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping


def page_rank(weights: Mapping[tuple, int], iterations: int) -> dict:
    """Compute each node's PageRank from edge weights keyed by ``(source, target)``."""
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(ranks[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return ranks


def greedy_cover(sets: Mapping[str, set]) -> list[tuple[str, int]]:
    """Return the greedy set cover as ``(name, marginal gain)`` pairs in selection order."""
    selected, uncovered = [], set().union(*sets.values())
    while uncovered:
        best = max(sorted(sets), key=lambda name: len(sets[name] & uncovered))
        selected.append((best, len(sets[best] & uncovered)))
        uncovered -= sets[best]
    return selected


def remove_json_key(value, key: str) -> tuple[object, int]:
    """Recursively remove ``key`` from parsed JSON, returning the result and the removal count."""
    if isinstance(value, list):
        cleaned = [remove_json_key(element, key) for element in value]
        return [element for element, _ in cleaned], sum(
            num_removed for _, num_removed in cleaned
        )
    if isinstance(value, dict):
        names = [name for name in value if name != key]
        cleaned_values, num_removed = remove_json_key(
            [value[name] for name in names], key
        )
        return dict(zip(names, cleaned_values)), num_removed + (key in value)
    return value, 0
