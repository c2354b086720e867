"""Transformations that build the eight gold tables from silver.

Revenue (``total_vendas``) is the sum of prices, excluding freight. Sales counts include only rows
with a price, except in the headline KPIs. Means ignore nulls, and groups with a null key are
excluded. Ranks, tiers, shares and top-N lists are computed from rounded revenue.

The tables derive from a few shared aggregations, so a job only needs to compute each one once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, expr, when

from salesmart.functions.dates import month_label, month_start
from salesmart.functions.geo import in_bounding_box
from salesmart.functions.numbers import percent_change, round_half_even
from salesmart.functions.sums import (
    exact_mean,
    merge_subtotals,
    sum_subtotals,
    subtotal,
    total,
)
from salesmart.operators.ranking import (
    add_average_rank_single_partition,
    performance_tier,
    share_of_total,
)

# Top-N limits, and the lookback window in days before the latest sale.
TOP_PRODUCTS = 20
TOP_STATES = 10
RECENT_DAYS = 30

# Maps each measure to its (sum, non-null count, mean) output columns.
_MEASURES = {
    "preco": ("total_vendas", "qtd_vendas", "ticket_medio"),
    "avaliacao": ("total_avaliacoes", "qtd_avaliacoes", "avaliacao_media"),
    "frete": ("total_fretes", "qtd_fretes", "frete_medio"),
}


def build_sales_aggregates() -> list[Column]:
    """Build additive aggregates: a row count (``total_pedidos``) and a sum and count per measure.

    Each sum is also output as ``subtotal_<field>`` for rolling up to a coarser grain.
    """
    aggregates = [expr("count(*) AS total_pedidos")]
    for field, (sum_col, count_col, _) in _MEASURES.items():
        aggregates += [
            total(field).alias(sum_col),
            expr(f"count({field}) AS {count_col}"),
        ]
        aggregates.append(subtotal(field).alias(f"subtotal_{field}"))
    return aggregates


def build_rollup_aggregates() -> list[Column]:
    """Build aggregates that roll up ``build_sales_aggregates`` results to a coarser grain."""
    aggregates = [expr("sum(total_pedidos) AS total_pedidos")]
    for field, (sum_col, count_col, _) in _MEASURES.items():
        aggregates.append(sum_subtotals(f"subtotal_{field}").alias(sum_col))
        aggregates.append(expr(f"sum({count_col}) AS {count_col}"))
    return aggregates


def add_means(totals: DataFrame) -> DataFrame:
    """Add the mean price, rating and freight to rows aggregated with ``build_sales_aggregates``."""
    mean_exprs = [
        f"try_divide({sum_col}, {count_col}) AS {mean_col}"
        for sum_col, count_col, mean_col in _MEASURES.values()
    ]
    return totals.selectExpr("*", *mean_exprs)


def aggregate_totals(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute unrounded counts, sums and means per key. Spark prunes unused aggregates."""
    return add_means(sales.groupBy(*keys).agg(*build_sales_aggregates()))


def compute_monthly_subtotals(silver: DataFrame) -> DataFrame:
    """Pre-aggregate counts and subtotals by category, state and month start date.

    The category, state and monthly marts give the same results from this output as from silver.
    """
    month = month_start("data_compra").alias("data_compra")
    aggregated = silver.groupBy("categoria", "estado", month).agg(
        *build_sales_aggregates()
    )
    return aggregated.drop(*(sum_col for sum_col, _, _ in _MEASURES.values()))


def _aggregate_or_roll_up(df: DataFrame, key: str) -> DataFrame:
    """Apply ``aggregate_totals`` to sales, or roll up ``compute_monthly_subtotals`` output."""
    subtotal_cols = [f"subtotal_{field}" for field in _MEASURES]
    if not set(subtotal_cols) <= set(df.columns):
        return aggregate_totals(df, key)
    merged_subtotals = [merge_subtotals(name).alias(name) for name in subtotal_cols]
    return add_means(df.groupBy(key).agg(*build_rollup_aggregates(), *merged_subtotals))


def category_totals(silver: DataFrame) -> DataFrame:
    """Aggregate by category for the category sales and category shares marts."""
    return _aggregate_or_roll_up(silver.filter("categoria IS NOT NULL"), "categoria")


def state_totals(silver: DataFrame) -> DataFrame:
    """Aggregate by state for the state sales and top states marts."""
    return _aggregate_or_roll_up(silver.filter("estado IS NOT NULL"), "estado")


def compute_product_totals(silver: DataFrame) -> DataFrame:
    """Aggregate by product for the top products mart.

    Unlike the other aggregations, its cardinality grows with the data.
    """
    totals = aggregate_totals(silver.filter("produto IS NOT NULL"), "produto")
    return totals.select("produto", "total_vendas", "qtd_vendas", "avaliacao_media")


def daily_totals(silver: DataFrame) -> DataFrame:
    """Aggregate by date for the monthly mart and headline KPIs. Null dates form one group."""
    return _aggregate_or_roll_up(silver, "data_compra")


def map_totals(silver: DataFrame) -> DataFrame:
    """Compute totals, mean coordinates and mean distance per state within the bounding box."""
    in_bounds = silver.filter(col("estado").isNotNull() & in_bounding_box())
    return in_bounds.groupBy("estado", "regiao").agg(
        *build_sales_aggregates(),
        exact_mean("lat").alias("latitude"),
        exact_mean("lon").alias("longitude"),
        exact_mean("distancia_sp_km").alias("distancia_media_sp"),
    )


def round_measures(df: DataFrame, scale: int = 2) -> DataFrame:
    """Round all double columns (sums and means) using half-even rounding."""
    measure_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: round_half_even(col(name), scale) for name in measure_cols}
    )


def _add_revenue_share_and_sort(totals: DataFrame, key: str) -> DataFrame:
    share = round_half_even(share_of_total(totals, "total_vendas"), 2)
    return totals.withColumn("participacao_vendas", share).orderBy(
        desc("total_vendas"), key
    )


def sales_by_category(silver: DataFrame) -> DataFrame:
    """Return revenue, mean price, sales count and mean rating per category."""
    return round_measures(
        category_totals(silver).selectExpr(
            "categoria",
            "total_vendas",
            "ticket_medio AS preco_medio",
            "qtd_vendas",
            "avaliacao_media",
        )
    )


def sales_by_state(silver: DataFrame) -> DataFrame:
    """Return revenue, sales count, mean rating and mean per-sale freight by state.

    States that are not in the lookup are included.
    """
    return round_measures(
        state_totals(silver).select(
            "estado", "total_vendas", "qtd_vendas", "avaliacao_media", "frete_medio"
        )
    )


def sales_by_month(silver: DataFrame) -> DataFrame:
    """Return revenue, sales count and mean rating per purchase month. Null dates form one group."""
    by_month = daily_totals(silver).groupBy(month_label("data_compra").alias("ano_mes"))
    totals = add_means(by_month.agg(*build_rollup_aggregates()))
    return round_measures(
        totals.select("ano_mes", "total_vendas", "qtd_vendas", "avaliacao_media")
    )


def top_products(silver: DataFrame, count: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``count`` products by revenue, breaking ties by ascending name."""
    return (
        round_measures(compute_product_totals(silver))
        .orderBy(desc("total_vendas"), "produto")
        .limit(count)
    )


def sales_on_map(silver: DataFrame) -> DataFrame:
    """Return map metrics, revenue rank and performance tier per state from geo-enriched silver."""
    metrics = add_means(map_totals(silver)).select(
        "estado",
        "regiao",
        "total_vendas",
        "qtd_vendas",
        "ticket_medio",
        "avaliacao_media",
        "latitude",
        "longitude",
        "frete_medio",
        "distancia_media_sp",
    )
    states = round_measures(metrics, 4)
    return add_average_rank_single_partition(
        states, "total_vendas", name="ranking_vendas", row_id="estado"
    ).withColumn("categoria_performance", performance_tier(states, "total_vendas"))


def mark_recent(
    df: DataFrame, all_sales: DataFrame, days: int = RECENT_DAYS
) -> DataFrame:
    """Add a ``recent`` flag for rows within ``days`` of the latest date in ``all_sales``.

    The flag is null if the purchase date is null.
    """
    cutoff = all_sales.agg(date_sub(F.max("data_compra"), days)).scalar()
    return df.withColumn("recent", col("data_compra") >= cutoff)


def build_growth_aggregates() -> list[Column]:
    """Build aggregates that compare recent and prior totals in the output of ``mark_recent``.

    The prior period is all history before the cutoff, not just the previous month. With years of
    steady sales, the reported growth is therefore close to -100 percent.
    """
    recent_revenue = sum_subtotals("CASE WHEN recent THEN subtotal_preco END")
    prior_revenue = sum_subtotals("CASE WHEN NOT recent THEN subtotal_preco END")
    recent_orders = expr("sum(if(recent, total_pedidos, 0))")
    prior_orders = expr("sum(if(NOT recent, total_pedidos, 0))")
    return [
        recent_revenue.alias("vendas_recentes"),
        prior_revenue.alias("vendas_anteriores"),
        recent_orders.alias("pedidos_recentes"),
        prior_orders.alias("pedidos_anteriores"),
        when(recent_orders > 0, percent_change(recent_revenue, prior_revenue)).alias(
            "crescimento_vendas_30d"
        ),
        when(recent_orders > 0, percent_change(recent_orders, prior_orders)).alias(
            "crescimento_pedidos_30d"
        ),
    ]


def headline_kpis(silver: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Return one row of unrounded totals, means, distinct counts, date range and growth.

    The result is empty if there are no sales.
    """

    def count_rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    daily = daily_totals(silver)
    sellers = silver.select("vendedor").dropna().distinct()
    grand_totals = mark_recent(daily, daily, recent_days).agg(
        *build_rollup_aggregates(),
        *build_growth_aggregates(),
        F.min("data_compra").alias("periodo_inicio"),
        F.max("data_compra").alias("periodo_fim"),
    )
    return add_means(grand_totals.filter("total_pedidos > 0")).select(
        "total_vendas",
        "total_pedidos",
        "ticket_medio",
        "avaliacao_media",
        "frete_medio",
        count_rows(state_totals(silver)).alias("total_estados"),
        count_rows(compute_product_totals(silver)).alias("total_produtos"),
        count_rows(category_totals(silver)).alias("total_categorias"),
        count_rows(sellers).alias("total_vendedores"),
        "periodo_inicio",
        "periodo_fim",
        "crescimento_vendas_30d",
        "crescimento_pedidos_30d",
    )


def top_states(silver: DataFrame, count: int = TOP_STATES) -> DataFrame:
    """Return the top ``count`` states by revenue, each with its share of all states' revenue."""
    states = state_totals(silver).selectExpr(
        "estado",
        "total_vendas",
        "qtd_vendas AS qtd_pedidos",
        "ticket_medio",
        "avaliacao_media",
        "frete_medio",
    )
    return _add_revenue_share_and_sort(round_measures(states), "estado").limit(count)


def ranked_categories(silver: DataFrame) -> DataFrame:
    """Return all categories with their revenue share, sorted by descending revenue."""
    categories = category_totals(silver).selectExpr(
        "categoria",
        "total_vendas",
        "qtd_vendas AS qtd_pedidos",
        "ticket_medio",
        "avaliacao_media",
    )
    return _add_revenue_share_and_sort(round_measures(categories), "categoria")
