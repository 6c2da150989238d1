"""Brute-force reference implementations of the library's algorithms, in pure Python."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import pairwise


def squared_edge_distance(point: dict, shape: list) -> Fraction:
    """Return the exact squared distance from a point to the shape's nearest edge."""
    squared_distances = []
    for a, b in (
        edge for polygon in shape for ring in polygon for edge in pairwise(ring)
    ):
        dx = Fraction(b["x"] - a["x"])
        dy = Fraction(b["y"] - a["y"])
        px = Fraction(point["x"] - a["x"])
        py = Fraction(point["y"] - a["y"])
        projection = (
            min(max((px * dx + py * dy) / (dx * dx + dy * dy), 0), 1) if dx or dy else 0
        )
        squared_distances.append(
            (px - projection * dx) ** 2 + (py - projection * dy) ** 2
        )
    return min(squared_distances)


def is_within(point: dict, shape: list) -> bool:
    """Test by winding angle whether a non-boundary point is inside a polygon's shell and outside its holes."""

    def in_ring(ring: list) -> bool:
        angles = [
            math.atan2(vertex["y"] - point["y"], vertex["x"] - point["x"])
            for vertex in ring
        ]
        return (
            abs(sum(math.remainder(b - a, math.tau) for a, b in pairwise(angles)))
            > math.pi
        )

    return any(
        in_ring(shell) and not any(map(in_ring, holes)) for shell, *holes in shape
    )


def squared_distance(point: dict, shape: list) -> Fraction:
    return (
        Fraction(0) if is_within(point, shape) else squared_edge_distance(point, shape)
    )


def components(edges: Iterable[tuple]) -> list[tuple]:
    """Return connected components as sorted ``(node, smallest node in component, component size)`` tuples."""
    component_by_node: dict = {}
    for a, b in edges:
        component_a = component_by_node.setdefault(a, {a})
        component_b = component_by_node.setdefault(b, {b})
        if component_a is not component_b:
            component_a |= component_b
            component_by_node.update(dict.fromkeys(component_b, component_a))
    return sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


def roc_auc(scored: Sequence[tuple[int, float]]) -> float:
    positives, negatives = (
        [score for label, score in scored if label == class_label]
        for class_label in (1, 0)
    )
    return (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )


def average_precision(scored: Sequence[tuple[int, float]]) -> float:
    precisions = []
    for threshold in (score for label, score in scored if label):
        flagged_labels = [label for label, score in scored if score >= threshold]
        precisions.append(sum(flagged_labels) / len(flagged_labels))
    return sum(precisions) / len(precisions)
