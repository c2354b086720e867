"""Seller reports. Partial aggregation before each shuffle limits skew from a dominant seller."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, months_between

from salesmart.functions.dates import month_label, month_start
from salesmart.functions.numbers import percentage, round_half_even
from salesmart.functions.sums import as_subtotal, exact_sum, sum_subtotals
from salesmart.operators import marts
from salesmart.operators.ranking import top_name_by_score


def compute_seller_growth(
    silver: DataFrame, days: int = marts.RECENT_DAYS
) -> DataFrame:
    """Compute growth KPIs per seller, using the same cutoff for all sellers."""
    sales = silver.filter("vendedor IS NOT NULL").withColumns(
        {"subtotal_preco": as_subtotal("preco"), "total_pedidos": lit(1)}
    )
    return (
        marts.mark_recent(sales, silver, days)
        .groupBy("vendedor")
        .agg(*marts.build_growth_aggregates())
    )


def build_scorecards(silver: DataFrame) -> DataFrame:
    """Return each seller's KPIs and top category by order count."""
    sales = silver.filter("vendedor IS NOT NULL")
    category_totals = sales.groupBy("vendedor", "categoria").agg(
        *marts.build_sales_aggregates(),
        F.min("data_compra").alias("periodo_inicio"),
        F.max("data_compra").alias("periodo_fim"),
    )
    totals = category_totals.groupBy("vendedor").agg(
        *marts.build_rollup_aggregates(),
        F.min("periodo_inicio").alias("periodo_inicio"),
        F.max("periodo_fim").alias("periodo_fim"),
        top_name_by_score("categoria", "total_pedidos").alias("categoria_principal"),
    )
    distinct_counts = sales.groupBy("vendedor").agg(
        count_distinct("produto").alias("total_produtos"),
        count_distinct("estado").alias("total_estados"),
    )
    return marts.add_means(totals.join(distinct_counts, "vendedor")).select(
        "vendedor",
        "total_pedidos",
        "total_vendas",
        "ticket_medio",
        "avaliacao_media",
        "frete_medio",
        "total_produtos",
        "total_estados",
        "periodo_inicio",
        "periodo_fim",
        "categoria_principal",
    )


def compute_market_concentration(silver: DataFrame) -> DataFrame:
    """Return the leading seller and Herfindahl index of seller shares per category and month.

    Only sellers with positive revenue are included. The index is 10,000 for a single seller.
    """
    seller_revenue = (
        silver.filter(
            "categoria IS NOT NULL AND vendedor IS NOT NULL AND data_compra IS NOT NULL"
        )
        .groupBy("categoria", month_start("data_compra").alias("month"), "vendedor")
        .agg(round_half_even(exact_sum("preco"), 2).alias("revenue"))
        .filter("revenue > 0")
    )
    market_total = exact_sum("revenue")
    return seller_revenue.groupBy(
        "categoria", month_label("month").alias("ano_mes")
    ).agg(
        count("*").alias("total_vendedores"),
        market_total.alias("total_vendas"),
        top_name_by_score("vendedor", "revenue").alias("lider"),
        percentage(F.max("revenue"), market_total).alias("participacao_lider"),
        (expr("sum(revenue * revenue)") / (market_total * market_total) * 10_000).alias(
            "concentracao"
        ),
    )


def compute_cohort_retention(silver: DataFrame) -> DataFrame:
    """Count active sellers by month of first sale (``coorte``) and months elapsed since then.

    ``retencao`` is the active percentage of the cohort. Months with no active sellers are omitted.
    """
    sales = silver.filter("vendedor IS NOT NULL AND data_compra IS NOT NULL")
    monthly_totals = marts.aggregate_totals(
        sales, "vendedor", month_start("data_compra").alias("month")
    )
    cohorts = (
        monthly_totals.withColumn(
            "first", F.min("month").over(Window.partitionBy("vendedor"))
        )
        .groupBy(
            month_label("first").alias("coorte"),
            months_between("month", "first").cast("int").alias("meses"),
        )
        .agg(
            count("*").alias("total_vendedores"),
            sum_subtotals("subtotal_preco").alias("total_vendas"),
        )
    )
    cohort_size = F.max("total_vendedores").over(Window.partitionBy("coorte"))
    return cohorts.withColumn(
        "retencao", percentage(col("total_vendedores"), cohort_size)
    )
