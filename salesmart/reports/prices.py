"""Reports that attribute month-over-month revenue changes to price, volume and product range.

The mean price in the category mart depends on the product mix, so these reports compare each
product with its own previous calendar month. They use sales that have a date, a category, a
product and a positive price. Each product has one row per month, which bounds window partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    exp,
    expm1,
    lead,
    ln,
    when,
    zeroifnull,
)

from salesmart.functions.dates import month_label, month_start
from salesmart.functions.numbers import round_half_even
from salesmart.functions.sums import exact_difference, total
from salesmart.operators.marts import round_measures, aggregate_totals


def _filter_priced_sales(silver: DataFrame) -> DataFrame:
    return silver.dropna(subset=["categoria", "produto", "data_compra"]).filter(
        "preco > 0"
    )


def _adjacent_month_value(column: str, offset: int) -> Column:
    """Return the product's ``column`` in the next (1) or previous (-1) calendar month, or null."""
    by_month = Window.partitionBy("categoria", "produto").orderBy("month")
    is_adjacent = lead("month", offset).over(by_month) == add_months("month", offset)
    return when(is_adjacent, lead(column, offset).over(by_month))


def compute_revenue_bridge(silver: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into four effects.

    For products sold in both months, ``efeito_volume`` is the change in quantity at last month's
    mean price, and ``efeito_preco`` is the rest of their revenue change. ``efeito_entradas`` is the
    revenue from products not sold last month, and ``efeito_saidas`` is the revenue lost from
    products not sold this month.
    """
    sales = _filter_priced_sales(silver)
    products = aggregate_totals(
        sales, "categoria", "produto", month_start("data_compra").alias("month")
    )
    with_adjacent_months = products.withColumns(
        {
            "revenue_before": _adjacent_month_value("total_vendas", -1),
            "sales_before": _adjacent_month_value("qtd_vendas", -1),
            "stops": _adjacent_month_value("qtd_vendas", 1).isNull(),
        }
    )
    # Round the quotient so that floating-point error cannot decide a half-cent tie.
    sold_struct = """struct(month, total_vendas AS now, revenue_before AS before,
        round((qtd_vendas - sales_before) * revenue_before / sales_before, 9) AS volume)"""
    exit_struct = """CASE WHEN stops THEN struct(add_months(month, 1) AS month, NULL AS now,
        total_vendas AS before, NULL AS volume) END"""
    return (
        with_adjacent_months.selectExpr(
            "categoria", f"inline(array({sold_struct}, {exit_struct}))"
        )
        .filter(col("month") <= sales.agg(F.max("data_compra")).scalar())
        .withColumn("change", exact_difference("now", "before"))
        .groupBy("categoria", month_label("month").alias("ano_mes"))
        .agg(
            total("before").alias("vendas_anteriores"),
            round_half_even(total("volume"), 2).alias("efeito_volume"),
            total("change").alias("efeito_preco"),
            total("if(before IS NULL, now, 0)").alias("efeito_entradas"),
            total("if(now IS NULL, -before, 0)").alias("efeito_saidas"),
            total("now").alias("total_vendas"),
        )
        .withColumn("efeito_preco", exact_difference("efeito_preco", "efeito_volume"))
    )


def compute_price_index(silver: DataFrame) -> DataFrame:
    """Compute a chained Jevons index (base 100) of like-for-like prices per category and month.

    ``variacao_mensal`` is the geometric mean price change, in percent, of the products sold in
    both months. If there are none, it is null and the index carries forward.
    """
    products = (
        _filter_priced_sales(silver)
        .groupBy("categoria", "produto", month_start("data_compra").alias("month"))
        .agg(avg(ln("preco")).alias("log_price"))
    )
    monthly_changes = (
        products.withColumn(
            "change", col("log_price") - _adjacent_month_value("log_price", -1)
        )
        .groupBy("categoria", "month")
        .agg(
            count("change").alias("produtos_comparados"), avg("change").alias("change")
        )
    )
    cumulative_change = F.sum("change").over(
        Window.partitionBy("categoria").orderBy("month")
    )
    index = monthly_changes.select(
        "categoria",
        month_label("month").alias("ano_mes"),
        "produtos_comparados",
        (expm1("change") * 100).alias("variacao_mensal"),
        (exp(zeroifnull(cumulative_change)) * 100).alias("indice"),
    )
    return round_measures(index, 4)
