"""Brute-force reference implementations for jobs that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import pairwise


def find_components(
    nodes: Iterable[int], linked_sets: Iterable[Iterable[int]]
) -> dict[int, frozenset[int]]:
    """Map each node to its connected component by repeatedly merging sets."""
    components = {node: frozenset([node]) for node in nodes}
    for linked_nodes in linked_sets:
        merged = frozenset().union(*(components[node] for node in linked_nodes))
        components.update(dict.fromkeys(merged, merged))
    return components


def count_transitions(paths: Iterable[list[Hashable]]) -> dict[Hashable, Counter]:
    """Count the transitions between consecutive states. A next state of None marks the end of a path."""
    transitions = defaultdict(Counter)
    for path in paths:
        for state, next_state in pairwise([*path, None]):
            transitions[state][next_state] += 1
    return transitions


def hitting_probabilities(
    transitions: dict[Hashable, Counter], target: Hashable, removed: Hashable = None
) -> dict[Hashable, float]:
    """Compute each state's probability of reaching `target` without entering `removed`, by fixed-point iteration."""
    probs = {state: float(state == target) for state in transitions}
    while True:
        prev_probs = dict(probs)
        for state in transitions.keys() - {target, removed}:
            probs[state] = (
                sum(probs.get(dst, 0) * n for dst, n in transitions[state].items())
                / transitions[state].total()
            )
        if all(abs(probs[state] - prev_probs[state]) < 1e-15 for state in transitions):
            return probs
