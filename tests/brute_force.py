"""Brute-force reference implementations of the algorithms that have no reference SQL."""

from collections.abc import Callable, Hashable, Iterable

import numpy as np


def components(nodes: Iterable[Hashable], get_neighbours: Callable) -> list[set]:
    unvisited, connected_components = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in get_neighbours(node)
            } & unvisited
            unvisited -= frontier
        connected_components.append(component)
    return connected_components


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(shorter, longer)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def is_on_map(sale) -> bool:
    return (
        None not in (sale.lat, sale.lon)
        and -33 <= sale.lat <= 5
        and -74 <= sale.lon <= -32
    )


def mean_distance_km(origin: tuple[float, float], points: np.ndarray) -> float:
    (lat0, lon0), (lat, lon) = np.radians(origin), np.radians(points).T
    h = (
        np.sin((lat - lat0) / 2) ** 2
        + np.cos(lat0) * np.cos(lat) * np.sin((lon - lon0) / 2) ** 2
    )
    return float(np.mean(2 * 6371 * np.arcsin(np.sqrt(h))))


def min_mean_distance_km(points: np.ndarray) -> float:
    """Minimize the mean distance by coarse-to-fine grid search from the best input point."""
    best = min(
        np.unique(points, axis=0), key=lambda point: mean_distance_km(point, points)
    )
    offsets = np.mgrid[-4:5, -4:5].reshape(2, -1).T
    for step in 4 * 0.7 ** np.arange(40):
        best = min(
            best + offsets * step, key=lambda point: mean_distance_km(point, points)
        )
    return mean_distance_km(best, points)
