"""Enrich sales with regions, imputed coordinates and distances using the state lookup."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from salesmart.functions.geo import (
    ORIGIN,
    SALE_POINT,
    Point,
    distance_km,
    in_bounding_box,
    unit_vector,
)
from salesmart.functions.names import column_named
from salesmart.operators.joins import broadcast_if_small

# Default region for sales whose state is missing or unknown.
OTHER_REGION = "Outros"

_TWO_LETTER_CODE_COUNT = 26 * 26


def join_state_lookup(df: DataFrame, states: DataFrame) -> DataFrame:
    """Left join on upper-cased ``estado`` to add ``regiao`` and, for known states, ``centre``."""
    lookup = states.selectExpr("uf", "regiao", "struct(lat, lon) AS centre")
    joined = df.join(broadcast_if_small(lookup), expr("upper(estado) = uf"), "left")
    return joined.drop("uf").fillna({"regiao": OTHER_REGION})


def add_geography(
    sales: DataFrame, states: DataFrame, origin: Point = ORIGIN
) -> DataFrame:
    """Impute coordinates, then add ``coordenada_aproximada``, ``regiao`` and ``distancia_sp_km``.

    If either coordinate is missing or outside the bounding box, both are replaced with those of
    the state centre. Coordinates are unchanged if the state is unknown. No rows are added or
    dropped.
    """
    needs_imputation = ~in_bounding_box() & col("centre").isNotNull()
    flagged = join_state_lookup(sales, states).withColumn(
        "coordenada_aproximada", needs_imputation
    )
    imputed = flagged.withColumns(
        {
            axis: expr(f"if(coordenada_aproximada, centre.{axis}, {axis})")
            for axis in ("lat", "lon")
        }
    )
    geo_cols = (
        "coordenada_aproximada",
        "regiao",
        distance_km(origin).alias("distancia_sp_km"),
    )
    return imputed.select(*map(column_named, sales.columns), *geo_cols)


def collect_state_rows(states: DataFrame) -> list[Row]:
    """Collect the state lookup to the driver, sorted by two-letter state code."""
    rows = states.take(_TWO_LETTER_CODE_COUNT + 1)
    if len(rows) > _TWO_LETTER_CODE_COUNT:
        raise ValueError("the state lookup must have one row per two-letter code")
    return sorted(rows, key=lambda state: (state.uf, state.lat, state.lon))


def collect_state_centres(states: DataFrame) -> dict[str, tuple[float, float]]:
    """Map each two-letter state code to its centre coordinates, sorted by code."""
    return {state.uf: (state.lat, state.lon) for state in collect_state_rows(states)}


def add_argmin(df: DataFrame, cost_exprs: Iterable[str], output_col: str) -> DataFrame:
    """Add the zero-based index of the smallest of a few SQL expressions; ties go to the first.

    The expressions are compared within each row, which avoids exploding or shuffling rows.
    """
    return df.selectExpr("*", f"array({', '.join(cost_exprs)}) AS _costs").selectExpr(
        *df.columns,
        f"CAST(array_position(_costs, array_min(_costs)) - 1 AS INT) AS {output_col}",
    )


def add_nearest_state(
    sales: DataFrame, centres: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Add the state with the nearest centre and the distance to it. Requires both coordinates.

    Chord length gives the same ordering as great-circle distance without per-state trigonometry.
    Squared chord lengths are rounded at well below millimetre scale, so that floating-point error
    does not break ties.
    """
    axes = ("_x", "_y", "_z")

    def build_squared_chord_expr(centre: Point) -> str:
        deltas = (
            f"({axis} - {value})" for axis, value in zip(axes, unit_vector(centre))
        )
        return f"rint(1e13 * ({' + '.join(f'{delta} * {delta}' for delta in deltas)}))"

    # Non-nullable columns keep the generated code small enough for JIT compilation.
    components = zip(axes, unit_vector(SALE_POINT))
    with_vectors = sales.selectExpr(
        "*", *(f"coalesce({component}, 0) AS {axis}" for axis, component in components)
    )
    with_nearest = add_argmin(
        with_vectors, map(build_squared_chord_expr, centres.values()), "_nearest"
    )
    centres_sql = ", ".join(
        f"struct({lat!r}D AS lat, {lon!r}D AS lon)" for lat, lon in centres.values()
    )
    return with_nearest.withColumn(
        "_centre", expr(f"array({centres_sql})[_nearest]")
    ).select(
        *sales.columns,
        lit(list(centres))[col("_nearest")].alias("uf_proxima"),
        distance_km(("_centre.lat", "_centre.lon")).alias("distancia_km"),
    )
