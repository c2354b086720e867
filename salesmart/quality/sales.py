"""Audits of cleaned sales for values that pass cleaning but still distort the gold tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    upper,
    when,
    zeroifnull,
)

from salesmart.functions.geo import in_bounding_box
from salesmart.functions.numbers import round_half_even
from salesmart.functions.sums import exact_difference, total
from salesmart.literals import literal_table
from salesmart.operators.components import connected_components
from salesmart.operators.geography import (
    add_nearest_state,
    join_state_lookup,
    collect_state_centres,
)
from salesmart.operators.joins import join_salted
from salesmart.operators.ranking import compute_exact_medians, top_name_by_score
from salesmart.operators.spelling import build_single_edit_edges
from salesmart.plans.gold import Mart
from salesmart.scratch import materialize


def audit_coordinates(silver: DataFrame, states: DataFrame) -> DataFrame:
    """Count valid, incomplete, out-of-bounds and repairable coordinates per state.

    Also reports the revenue excluded from the map because its coordinates cannot be repaired.
    """
    flagged_df = silver.withColumn("valid", in_bounding_box())
    state_stats_df = flagged_df.groupBy("estado").agg(
        expr("count_if(valid) AS validas"),
        expr("count_if(lat IS NULL OR lon IS NULL) AS incompletas"),
        expr("count_if(NOT valid) AS unusable"),
        total("CASE WHEN NOT valid THEN preco END").alias("unusable_revenue"),
    )
    return join_state_lookup(state_stats_df, states).selectExpr(
        "estado",
        "regiao",
        "validas",
        "incompletas",
        "unusable - incompletas AS fora_da_area",
        "if(centre IS NULL, 0, unusable) AS reparadas",
        "if(centre IS NULL, unusable_revenue, 0) AS vendas_fora_do_mapa",
    )


def check_states_against_points(silver: DataFrame, states: DataFrame) -> DataFrame:
    """Find each in-bounds sale's nearest state centre and compare it with the reported state."""
    centres = collect_state_centres(states)
    nearest_df = add_nearest_state(silver.filter(in_bounding_box()), centres)
    reported_state = upper("estado")
    match_status = (
        when(reported_state == col("uf_proxima"), "match")
        .when(reported_state.isin(list(centres)), "mismatch")
        .otherwise("unknown")
    )
    return nearest_df.select(
        "bronze_id",
        "estado",
        "uf_proxima",
        "distancia_km",
        match_status.alias("situacao"),
    )


def find_price_outliers(
    silver: DataFrame, factor: float = 4, min_observations: int = 5
) -> DataFrame:
    """Return sales priced over ``factor`` times above or below their product's median price.

    Medians use positive prices only. Only products whose minimum or maximum price is an outlier
    are joined back to their sales.
    """
    priced_df = silver.filter("produto IS NOT NULL AND preco IS NOT NULL")
    medians_df = compute_exact_medians(
        priced_df.filter("preco > 0"), "produto", "preco"
    )
    price, median = col("preco"), col("median")
    price_ranges_df = priced_df.groupBy("produto").agg(
        F.min(price).alias("low"), F.max(price).alias("high")
    )
    has_outliers = (col("high") > median * factor) | (col("low") < median / factor)
    eligible_df = medians_df.filter(col("observations") >= min_observations).join(
        price_ranges_df, "produto"
    )
    median_lookup_df = materialize(
        eligible_df.filter(has_outliers).select("produto", median), "medians"
    )
    reason = when(price > median * factor, "high").when(price < median / factor, "low")
    return (
        join_salted(priced_df, median_lookup_df, ["produto"], row_id="bronze_id")
        .withColumn("motivo", reason)
        .filter("motivo IS NOT NULL")
        .select("bronze_id", "produto", price, median.alias("preco_mediano"), "motivo")
    )


def group_product_names(silver: DataFrame) -> DataFrame:
    """Cluster product names transitively by single edits, using the most frequent as canonical."""
    name_counts_df = materialize(
        silver.filter("produto != ''")
        .groupBy("produto")
        .agg(count("*").alias("total_pedidos")),
        "names",
    )
    components_df = connected_components(
        build_single_edit_edges(name_counts_df.select("produto"))
    )
    members_df = name_counts_df.join(
        components_df.toDF("produto", "component"), "produto", "left"
    ).withColumn("component", coalesce("component", "produto"))
    groups_df = members_df.groupBy("component").agg(
        top_name_by_score("produto", "total_pedidos").alias("produto_canonico"),
        count("*").alias("nomes_no_grupo"),
    )
    group_lookup_df = materialize(groups_df, "groups")
    mapping_df = join_salted(
        members_df,
        group_lookup_df,
        ["component"],
        size="nomes_no_grupo",
        row_id="produto",
    )
    return mapping_df.drop("component")


def reconcile_gold(silver: DataFrame, marts: Mapping[Mart, DataFrame]) -> DataFrame:
    """Return each gold table's totals and the silver revenue and row count it does not cover."""
    schema = "tabela STRING, linhas BIGINT, covered DOUBLE, quantidade BIGINT"
    coverage_df = literal_table(silver.sparkSession, [], schema)
    for mart, mart_df in marts.items():
        mart_totals = total("total_vendas"), zeroifnull(F.sum(mart.count))
        coverage_df = coverage_df.union(
            mart_df.agg(lit(mart.name), count("*"), *mart_totals)
        )
    silver_totals = struct(total("preco").alias("revenue"), count("*").alias("sales"))
    return coverage_df.withColumn("silver", silver.agg(silver_totals).scalar()).select(
        "tabela",
        "linhas",
        round_half_even(col("covered"), 2).alias("total_vendas"),
        "quantidade",
        round_half_even(exact_difference("silver.revenue", "covered"), 2).alias(
            "vendas_fora"
        ),
        expr("silver.sales - quantidade AS quantidade_fora"),
    )
