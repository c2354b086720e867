"""Geospatial expressions for coordinates in Brazil."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor

# Brazil's bounding box in degrees, the shipping origin in São Paulo and the Earth's radius.
LATITUDE_BOUNDS = (-33, 5)
LONGITUDE_BOUNDS = (-74, -32)
ORIGIN = (-23.55, -46.64)
EARTH_RADIUS_KM = 6371

Point = tuple[str | float, str | float]

SALE_POINT: Point = ("lat", "lon")


def _as_sql(point: Point) -> list[str]:
    return [
        coord if isinstance(coord, str) else f"({float(coord)!r}D)" for coord in point
    ]


def in_bounding_box() -> Column:
    """Check whether a sale is within the bounding box, inclusive. False if a coordinate is null."""
    (south, north), (west, east) = LATITUDE_BOUNDS, LONGITUDE_BOUNDS
    return expr(f"""lat IS NOT NULL AND lat >= {south} AND lat <= {north}
        AND lon IS NOT NULL AND lon >= {west} AND lon <= {east}""")


def unit_vector(point: Point) -> tuple[str, str, str]:
    """Return SQL expressions for a point's Cartesian coordinates on the unit sphere."""
    lat, lon = (f"radians({degrees})" for degrees in _as_sql(point))
    return f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})"


def distance_km(start: Point, end: Point = SALE_POINT) -> Column:
    """Compute the haversine distance between two points, each given as column names or degrees.

    Returns null if any coordinate is null.
    """
    (lat1, lon1), (lat2, lon2) = _as_sql(start), _as_sql(end)
    haversine = f"""pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"""
    # Clamp to [0, 1] to absorb rounding error for antipodes and invalid latitudes. The null check
    # is needed because least and greatest ignore nulls.
    return expr(
        f"""CASE WHEN {lat1} + {lon1} + {lat2} + {lon2} IS NOT NULL
            THEN 2 * asin(sqrt(least(greatest({haversine}, 0), 1))) * {EARTH_RADIUS_KM} END"""
    )


def grid_index(coord_col: str, cells_per_degree: int) -> Column:
    """Return the row or column index of the grid cell containing a coordinate."""
    return floor(col(coord_col) * cells_per_degree).cast("int")
