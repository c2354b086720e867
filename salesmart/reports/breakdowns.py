"""Totals, subtotals and revenue shares for dashboard filters and drill-downs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    when,
)

from salesmart.functions.dates import month_label, month_start
from salesmart.functions.numbers import percentage
from salesmart.functions.sums import exact_mean, exact_sum, sum_subtotals, total
from salesmart.operators import marts
from salesmart.operators.geography import join_state_lookup

CUBE_DIMENSIONS = ("ano_mes", "categoria", "estado", "tipo_pagamento")


def build_cube(silver: DataFrame) -> DataFrame:
    """Aggregate sales for every subset of ``CUBE_DIMENSIONS``.

    ``nivel`` is the grouping ID, with one bit per rolled-up dimension (8 for the first). It
    distinguishes subtotals from nulls in the data. The 16 grouping sets are computed from totals
    pre-aggregated at the finest grain rather than from individual sales.
    """
    month = month_start("data_compra").alias("month")
    preaggregated_df = silver.groupBy(month, *CUBE_DIMENSIONS[1:]).agg(
        *marts.build_sales_aggregates()
    )
    cube_df = (
        preaggregated_df.withColumn("ano_mes", month_label("month"))
        .cube(*CUBE_DIMENSIONS)
        .agg(grouping_id().cast("int").alias("nivel"), *marts.build_rollup_aggregates())
    )
    return marts.add_means(cube_df).select(
        "nivel",
        *CUBE_DIMENSIONS,
        "total_pedidos",
        "qtd_vendas",
        "total_vendas",
        "avaliacao_media"
    )


def build_region_drilldown(silver: DataFrame, states: DataFrame) -> DataFrame:
    """Roll up sales and distinct sellers by state, region and total, with parent revenue shares."""
    seller_totals_df = marts.aggregate_totals(silver, "estado", "vendedor")
    rollup_df = (
        join_state_lookup(seller_totals_df, states)
        .rollup("regiao", "estado")
        .agg(
            expr("decode(grouping_id(), 0, 'state', 1, 'region', 'total') AS nivel"),
            F.sum("total_pedidos").alias("total_pedidos"),
            sum_subtotals("subtotal_preco").alias("total_vendas"),
            count_distinct("vendedor").alias("total_vendedores"),
        )
    )
    parent_window = "PARTITION BY nivel, CASE WHEN nivel = 'state' THEN regiao END"
    revenue_share = percentage(
        col("total_vendas"), exact_sum("total_vendas", over=parent_window)
    )
    return rollup_df.select(
        "nivel",
        "regiao",
        "estado",
        "total_pedidos",
        "total_vendas",
        "total_vendedores",
        when(col("nivel") != "total", revenue_share).alias("participacao_vendas"),
    )


def compute_payment_mix(silver: DataFrame) -> DataFrame:
    """Aggregate sales by month and payment type, with instalments and share of monthly revenue."""
    payment_mix_df = (
        silver.filter("tipo_pagamento IS NOT NULL")
        .groupBy(month_start("data_compra").alias("ano_mes"), "tipo_pagamento")
        .agg(
            count("*").alias("total_pedidos"),
            count_if(col("parcelas") > 1).alias("pedidos_parcelados"),
            total("preco").alias("total_vendas"),
            exact_mean("preco").alias("ticket_medio"),
            exact_mean("parcelas").alias("parcelas_media"),
        )
        .withColumn("ano_mes", month_label("ano_mes"))
    )
    month_revenue = exact_sum("total_vendas", over="PARTITION BY ano_mes")
    return payment_mix_df.withColumn(
        "participacao_vendas", percentage(col("total_vendas"), month_revenue)
    )
