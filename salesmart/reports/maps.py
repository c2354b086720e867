"""Geospatial sales reports: distance bands, heatmaps, hotspots and delivery zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    min_by,
    struct,
)

from salesmart.functions.geo import grid_index, in_bounding_box
from salesmart.functions.numbers import percentage
from salesmart.functions.sums import (
    exact_mean,
    exact_sum,
    sum_subtotals,
    subtotal,
    total,
)
from salesmart.literals import literal_table
from salesmart.operators.components import connected_components
from salesmart.operators.geography import add_argmin, collect_state_centres
from salesmart.scratch import materialize

# Grid cells per degree at each zoom level. Each divides the finest, so cells roll up exactly.
ZOOM_LEVELS = (1, 4, 16)
FINEST_ZOOM = max(ZOOM_LEVELS)

# Cell IDs are row-major. Rows span more than 360 degrees so that neighbour offsets never wrap.
_CELLS_PER_ROW = 400 * FINEST_ZOOM
_FORWARD_NEIGHBOUR_OFFSETS = (1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1)


def aggregate_freight_by_distance_band(
    silver: DataFrame, band_km: int = 250
) -> DataFrame:
    """Aggregate freight and ratings by region and distance band from the origin.

    ``silver`` must include the geography columns.
    """
    band = (floor(col("distancia_sp_km") / band_km) * band_km).cast("int")
    freight = exact_sum("CASE WHEN preco IS NOT NULL THEN frete END")
    revenue = exact_sum("CASE WHEN frete IS NOT NULL THEN preco END")
    return (
        silver.filter(in_bounding_box())
        .groupBy("regiao", band.alias("faixa_km"))
        .agg(
            count("*").alias("total_pedidos"),
            count_if("coordenada_aproximada").alias("pedidos_aproximados"),
            exact_mean("frete").alias("frete_medio"),
            exact_mean("avaliacao").alias("avaliacao_media"),
            percentage(freight, revenue).alias("frete_percentual"),
        )
    )


def _aggregate_finest_cells(silver: DataFrame) -> DataFrame:
    grid_row = grid_index("lat", FINEST_ZOOM)
    grid_column = grid_index("lon", FINEST_ZOOM)
    return (
        silver.filter(in_bounding_box())
        .groupBy(grid_row.alias("linha"), grid_column.alias("coluna"))
        .agg(
            count("*").alias("orders"),
            subtotal("preco").alias("revenue"),
            subtotal("lat").alias("lat_sum"),
            subtotal("lon").alias("lon_sum"),
        )
    )


def build_heatmap(silver: DataFrame) -> DataFrame:
    """Compute sales count, revenue and mean position per grid cell at each of ``ZOOM_LEVELS``."""
    cells_by_zoom_df = _aggregate_finest_cells(silver).withColumn(
        "celulas_por_grau", explode(lit([*ZOOM_LEVELS]))
    )
    scaled_indices = {
        axis: expr(f"CAST(floor({axis} * celulas_por_grau / {FINEST_ZOOM}) AS INT)")
        for axis in ("linha", "coluna")
    }
    return (
        cells_by_zoom_df.withColumns(scaled_indices)
        .groupBy("celulas_por_grau", "linha", "coluna")
        .agg(
            F.sum("orders").alias("total_pedidos"),
            sum_subtotals("revenue").alias("total_vendas"),
            (sum_subtotals("lat_sum") / F.sum("orders")).alias("latitude"),
            (sum_subtotals("lon_sum") / F.sum("orders")).alias("longitude"),
        )
    )


def find_hotspots(silver: DataFrame) -> DataFrame:
    """Cluster adjacent cells whose sales counts are each at least the mean of non-empty cells.

    A hotspot is identified by its cell with the smallest row index, then column index.
    """
    cell_id = expr(f"linha * {_CELLS_PER_ROW} + coluna")
    cells_df = materialize(
        _aggregate_finest_cells(silver).drop("lat_sum", "lon_sum"), "cells"
    )
    dense_cells_df = cells_df.filter(
        col("orders") >= cells_df.agg(avg("orders")).scalar()
    )
    dense_cells_df = dense_cells_df.withColumn("node", cell_id)
    neighbour_id = explode(
        array(*(col("node") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    edges_df = dense_cells_df.select("node", neighbour_id.alias("neighbour")).join(
        dense_cells_df.selectExpr("node AS neighbour"), "neighbour", "left_semi"
    )
    return (
        dense_cells_df.join(
            connected_components(edges_df.orderBy("node")), "node", "left"
        )
        .groupBy(coalesce("component", "node").alias("area"))
        .agg(
            min_by("linha", "node").alias("linha"),
            min_by("coluna", "node").alias("coluna"),
            count("*").alias("celulas"),
            F.sum("orders").alias("total_pedidos"),
            sum_subtotals("revenue").alias("total_vendas"),
        )
        .drop("area")
    )


def _squared_distance_sql(centre: tuple[float, float]) -> str:
    delta_lat = f"(lat - {centre[0]!r}D)"
    delta_lon = f"(lon - {centre[1]!r}D)"
    return f"{delta_lat} * {delta_lat} + {delta_lon} * {delta_lon}"


def cluster_demand_zones(
    silver: DataFrame, states: DataFrame, iterations: int = 10
) -> DataFrame:
    """Cluster sales with k-means on coordinates in degrees, seeding one zone per state centre.

    Each iteration scans the points once and collects only the zone centroids to the driver. Counts
    and revenue are based on the zone assignments of the last iteration.
    """
    points_df = silver.filter(in_bounding_box())
    state_centres = collect_state_centres(states)
    centroids = list(state_centres.values())
    demand_by_zone = {}
    centroid_expr = struct(exact_mean("lat"), exact_mean("lon"))
    for remaining in reversed(range(iterations)):
        points_by_zone = add_argmin(
            points_df, map(_squared_distance_sql, centroids), "zone"
        ).groupBy("zone")
        metric_exprs = [] if remaining else [count("*"), total("preco")]
        for zone, centroid, *metrics in points_by_zone.agg(
            centroid_expr, *metric_exprs
        ).collect():
            centroids[zone], demand_by_zone[zone] = tuple(centroid), metrics
    return literal_table(
        silver.sparkSession,
        (
            (uf, *centroids[zone], *(demand_by_zone.get(zone) or (0, 0.0)))
            for zone, uf in enumerate(state_centres)
        ),
        "uf STRING, latitude DOUBLE, longitude DOUBLE, total_pedidos BIGINT, total_vendas DOUBLE",
    )
