"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

from fractions import Fraction

import numpy as np


def kendall_tau(x, y, weights=None) -> float | None:
    """Compute Kendall's tau-b from the full contingency table."""
    rows, cols = (np.unique(values, return_inverse=True)[1] for values in (x, y))
    counts = np.zeros((rows.max() + 1, cols.max() + 1))
    np.add.at(counts, (rows, cols), 1 if weights is None else weights)
    counts_above = counts.cumsum(axis=0) - counts
    concordant = counts_above.cumsum(axis=1) - counts_above
    discordant = counts_above.sum(axis=1, keepdims=True) - counts_above.cumsum(axis=1)
    untied = [
        (counts.sum() ** 2 - (counts.sum(axis=axis) ** 2).sum()) / 2 for axis in (0, 1)
    ]
    return (
        (counts * (concordant - discordant)).sum() / np.sqrt(untied[0] * untied[1])
        if all(untied)
        else None
    )


def pairwise_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(candidates - query, axis=1) for query in queries])


def locate_point_in_ring(point: tuple[float, float], ring: list[dict]) -> str:
    """Classify a point as ``inside``, ``outside`` or ``edge`` by ray casting with exact arithmetic."""
    x, y = map(Fraction, point)
    vertices = [(Fraction(vertex["x"]), Fraction(vertex["y"])) for vertex in ring]
    inside = False
    for (x1, y1), (x2, y2) in zip(vertices, vertices[1:] + vertices[:1]):
        in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return "edge"
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return "inside" if inside else "outside"


def components(
    cells: set[tuple[int, int, int]], n_cols: int
) -> list[list[tuple[int, int, int]]]:
    """Return the sorted connected components of ``(period, row, column)`` cells, found by flood fill."""
    unvisited, result = set(cells), []
    while unvisited:
        component = [unvisited.pop()]
        for t, r, c in component:
            neighbours = {
                (t - 1, r, c),
                (t + 1, r, c),
                (t, r - 1, c),
                (t, r + 1, c),
                (t, r, (c - 1) % n_cols),
                (t, r, (c + 1) % n_cols),
            }
            component += neighbours & unvisited
            unvisited -= neighbours
        result.append(sorted(component))
    return sorted(result)


def log_loss(probabilities: np.ndarray, labels) -> float:
    return -np.log(
        np.maximum(probabilities[np.arange(len(labels)), labels], 1e-6)
    ).mean()
