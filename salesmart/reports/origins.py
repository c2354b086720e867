"""Find the shipping origin that minimises the mean great-circle distance to a region's sales.

Iterating over individual sales would take hundreds of iterations, each with a full scan. Instead,
one scan aggregates them into a polar grid centred on the current estimate, with cells that grow
with distance. The optimal origin for those cells is then computed in one task per region.

Distance is convex, so replacing sales with their cell centroid never increases the mean distance.
The minimum mean for the cells is therefore a lower bound for the sales. The search stops once the
true mean at the estimate is within tolerance of that bound, which takes two or three scans.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from salesmart.functions.geo import (
    EARTH_RADIUS_KM,
    ORIGIN,
    SALE_POINT,
    distance_km,
    in_bounding_box,
    unit_vector,
)
from salesmart.literals import literal_table
from salesmart.operators.geography import join_state_lookup
from salesmart.session import register_module_by_value

register_module_by_value(__name__)

# The mean distance may exceed the optimum by the larger of the relative and absolute tolerances.
RELATIVE_TOLERANCE = 5e-4
TOLERANCE_KM = 0.05

# 256 sectors, with ring radii growing by 10% from 5 m, give fewer than 40,000 grid cells.
_SECTORS = 256
_RING_GROWTH = 1.1
_INNER_RING_KM = 0.005

# These limits do not affect correctness: a search that fails to converge raises an error.
_MAX_SCANS = 25
_STEPS_PER_SCAN = 1000

_RESULT_SCHEMA = (
    "regiao STRING, total_pedidos BIGINT, distancia_media_sp DOUBLE, latitude DOUBLE, "
    "longitude DOUBLE, distancia_media_km DOUBLE"
)


def _aggregate_polar_cells(
    points: DataFrame, origins: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Count sales and sum their distances to the origin and unit vectors per region and cell."""
    origins_df = literal_table(
        points.sparkSession,
        ((region, *origin) for region, origin in origins.items()),
        "regiao STRING, lat0 DOUBLE, lon0 DOUBLE",
    )
    x, y, z = unit_vector(SALE_POINT)
    bearing = """atan2(
        sin(radians(lon - lon0)) * cos(radians(lat)),
        cos(radians(lat0)) * sin(radians(lat))
            - sin(radians(lat0)) * cos(radians(lat)) * cos(radians(lon - lon0)))"""
    return (
        points.join(broadcast(origins_df), "regiao", "left")
        .fillna(dict(zip(("lat0", "lon0"), ORIGIN)))
        .withColumn("km", distance_km(("lat0", "lon0")))
        .groupBy(
            "regiao",
            expr(f"floor(log({_RING_GROWTH}, greatest(km, {_INNER_RING_KM}))) AS ring"),
            expr(f"floor({bearing} * {_SECTORS} / (2 * pi())) AS sector"),
        )
        .agg(
            expr("count(*) AS sales"),
            expr("sum(km) AS km"),
            expr(f"sum({x}) AS x"),
            expr(f"sum({y}) AS y"),
            expr(f"sum({z}) AS z"),
        )
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _angular_distances(origin: np.ndarray, places: np.ndarray) -> np.ndarray:
    return 2 * np.arcsin(np.minimum(np.linalg.norm(places - origin, axis=1) / 2, 1))


def _spherical_median(places: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Approximate the unit vector that minimises the weighted mean angle to ``places``.

    Uses Weiszfeld's algorithm with a step-doubling line search. A second line search along the
    sum of the latest steps avoids zigzagging in narrow valleys of the objective.
    """

    def line_search(start: np.ndarray, step: np.ndarray) -> np.ndarray:
        best_point = start
        min_cost = weights @ _angular_distances(start, places)
        while (
            cost := weights
            @ _angular_distances(_normalize_vectors(start + step), places)
        ) < min_cost:
            best_point = _normalize_vectors(start + step)
            min_cost = cost
            step = 2 * step
        return best_point

    previous = origin = _normalize_vectors(weights @ places)
    for _ in range(_STEPS_PER_SCAN):
        scaled_weights = weights / np.maximum(
            np.sin(_angular_distances(origin, places)), 1e-9
        )
        candidate = line_search(
            origin, _normalize_vectors(scaled_weights @ places) - origin
        )
        previous, origin = origin, line_search(candidate, candidate - previous)
        if origin is previous:
            break
    return origin


def _lower_bound(origin: np.ndarray, places: np.ndarray, weights: np.ndarray) -> float:
    """Return a lower bound on the mean angle, valid for any ``origin`` and tight at the optimum.

    The optimum lies within twice the mean angle from ``origin``, and the mean decreases no faster
    than its initial slope. That slope is discontinuous at each of ``places``, so the bound is also
    computed with the nearest points snapped to ``origin``, minus their displacement.
    """
    angles = _angular_distances(origin, places)
    tangents = places - np.outer(places @ origin, origin)
    directions = tangents / np.maximum(
        np.linalg.norm(tangents, axis=1, keepdims=True), 1e-300
    )
    terms = (weights[:, None] * np.c_[np.ones(len(places)), angles, directions])[
        angles.argsort()
    ]
    prefix_sums = np.vstack([np.zeros(terms.shape[1]), terms.cumsum(axis=0)])
    cum_weight = prefix_sums[:, 0]
    cum_angle = prefix_sums[:, 1]
    cum_direction = prefix_sums[:, 2:]
    slope = np.maximum(
        np.linalg.norm(cum_direction[-1] - cum_direction, axis=1) - cum_weight, 0
    )
    return max(((cum_angle[-1] - cum_angle) * (1 - 2 * slope) - cum_angle).max(), 0)


def _solve_region(cells: pd.DataFrame) -> pd.DataFrame:
    sale_count = cells["sales"].sum()
    places = _normalize_vectors(cells[["x", "y", "z"]].to_numpy())
    weights = cells["sales"].to_numpy() / sale_count
    x, y, z = origin = _spherical_median(places, weights)
    mean_km = cells["km"].sum() / sale_count
    bound_km = _lower_bound(origin, places, weights) * EARTH_RADIUS_KM
    lat, lon = np.degrees([np.arcsin(z), np.arctan2(y, x)])
    return pd.DataFrame([(cells["regiao"][0], sale_count, mean_km, bound_km, lat, lon)])


def _evaluate_origins(
    points: DataFrame, origins: Mapping[str, tuple[float, float]]
) -> list[Row]:
    """Return each region's true mean distance to its origin, a lower bound and a refined origin."""
    schema = "regiao STRING, sales BIGINT, mean_km DOUBLE, bound_km DOUBLE, lat DOUBLE, lon DOUBLE"
    cells_by_region = _aggregate_polar_cells(points, origins).groupBy("regiao")
    return cells_by_region.applyInPandas(_solve_region, schema).collect()


def _is_within_tolerance(region: Row) -> bool:
    tolerance = max(RELATIVE_TOLERANCE * region.bound_km, TOLERANCE_KM)
    return region.mean_km <= region.bound_km + tolerance


def find_optimal_origins(silver: DataFrame, states: DataFrame) -> DataFrame:
    """Return each region's optimal origin, with the current and optimised mean distances.

    Only sales inside the bounding box are used. Raises ``ArithmeticError`` unless every origin
    is proven to be within tolerance.
    """
    points = join_state_lookup(silver.where(in_bounding_box()), states).select(
        "regiao", "lat", "lon"
    )
    regions = _evaluate_origins(points, {})
    baseline_km = {region.regiao: region.mean_km for region in regions}
    origins = dict.fromkeys(baseline_km, ORIGIN)
    scans = 1
    while unconverged := [
        region for region in regions if not _is_within_tolerance(region)
    ]:
        if scans == _MAX_SCANS:
            names = ", ".join(region.regiao for region in unconverged)
            raise ArithmeticError(
                f"no origin is proven best for {names} after {scans} scans"
            )
        origins |= {region.regiao: (region.lat, region.lon) for region in unconverged}
        regions, scans = _evaluate_origins(points, origins), scans + 1
    rows = (
        (r.regiao, r.sales, baseline_km[r.regiao], *origins[r.regiao], r.mean_km)
        for r in regions
    )
    return literal_table(silver.sparkSession, rows, _RESULT_SCHEMA)
