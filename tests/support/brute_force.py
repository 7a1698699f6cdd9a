"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import accumulate


def find_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    """Find the connected components of a graph using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        components.append(component)
    return components


def roc_auc(labeled_scores: Iterable[tuple[bool, float]]) -> float:
    """Return the probability that a positive example scores above a negative one, counting ties as half."""
    labeled_scores = list(labeled_scores)
    positives = [score for label, score in labeled_scores if label]
    negatives = sorted(score for label, score in labeled_scores if not label)
    return sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ) / (2 * len(positives) * len(negatives))


def reference_isotonic_fit(
    successes: Sequence[int], trials: Sequence[int]
) -> list[float]:
    """Fit isotonic regression with the max-min formula: the maximum over start indices of the minimum pooled rate."""
    success_sums = [0, *accumulate(successes)]
    trial_sums = [0, *accumulate(trials)]
    size = len(successes)

    def pooled_rate(start: int, end: int) -> float:
        return (success_sums[end + 1] - success_sums[start]) / (
            trial_sums[end + 1] - trial_sums[start]
        )

    return [
        max(
            min(pooled_rate(start, end) for end in range(i, size))
            for start in range(i + 1)
        )
        for i in range(size)
    ]
