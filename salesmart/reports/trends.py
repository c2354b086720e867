"""Revenue trends. Windows run over daily or monthly totals, so the date range bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    row_number,
    sequence,
    struct,
    when,
)

from salesmart.functions.dates import month_label, month_start
from salesmart.functions.numbers import percent_change
from salesmart.functions.sums import sum_subtotals
from salesmart.operators.marts import aggregate_totals


def compute_category_growth(silver: DataFrame) -> DataFrame:
    """Compute each category's monthly and year-to-date revenue, with MoM and YoY growth."""
    sales = silver.filter("categoria IS NOT NULL AND data_compra IS NOT NULL")
    monthly_totals = aggregate_totals(
        sales, "categoria", month_start("data_compra").alias("month")
    )
    by_month = Window.partitionBy("categoria").orderBy(
        expr("year(month) * 12 + month(month)")
    )
    year_to_date = "PARTITION BY categoria, year(month) ORDER BY month"

    def compute_growth(months_ago: int) -> Column:
        prior_revenue = F.max("total_vendas").over(
            by_month.rangeBetween(-months_ago, -months_ago)
        )
        return percent_change(col("total_vendas"), prior_revenue)

    return monthly_totals.select(
        "categoria",
        month_label("month").alias("ano_mes"),
        "total_vendas",
        sum_subtotals("subtotal_preco", over=year_to_date).alias("acumulado_ano"),
        compute_growth(1).alias("crescimento_mensal"),
        compute_growth(12).alias("crescimento_anual"),
    )


def _fill_missing_days(daily_totals: DataFrame, sales: DataFrame) -> DataFrame:
    """Zero-fill each state's ``daily_totals`` over the full date range of ``sales``.

    Each row is exploded to cover the gap until the next one, which avoids a calendar table join.
    """
    bounds = struct(
        F.min("data_compra").alias("first"), F.max("data_compra").alias("last")
    )
    period = sales.agg(bounds).scalar()
    by_day = Window.partitionBy("estado").orderBy("data_compra")
    is_first = row_number().over(by_day) == 1
    spans = daily_totals.withColumns(
        {
            "since": when(is_first, period["first"]).otherwise(col("data_compra")),
            "until": coalesce(lead("data_compra").over(by_day) - 1, period["last"]),
        }
    )
    return spans.withColumn("dia", explode(sequence("since", "until"))).selectExpr(
        "estado",
        "dia",
        "if(dia = data_compra, total_pedidos, 0) AS total_pedidos",
        "if(dia = data_compra, total_vendas, 0) AS total_vendas",
        "if(dia = data_compra, subtotal_preco, NULL) AS subtotal_preco",
    )


def compute_trailing_state_revenue(silver: DataFrame) -> DataFrame:
    """Compare trailing 30-day revenue with the prior 30 days for every state and calendar day."""
    sales = silver.filter("estado IS NOT NULL AND data_compra IS NOT NULL")
    series = _fill_missing_days(aggregate_totals(sales, "estado", "data_compra"), sales)

    def sum_revenue(start_days_ago: int, end_days_ago: int) -> Column:
        frame = f"ROWS BETWEEN {start_days_ago} PRECEDING AND {end_days_ago} PRECEDING"
        return sum_subtotals(
            "subtotal_preco", over=f"PARTITION BY estado ORDER BY dia {frame}"
        )

    rolling_sums = {
        "vendas_30d": sum_revenue(29, 0),
        "vendas_30d_anteriores": sum_revenue(59, 30),
    }
    change = percent_change(col("vendas_30d"), col("vendas_30d_anteriores"))
    return (
        series.withColumns(rolling_sums)
        .withColumn("crescimento", change)
        .drop("subtotal_preco")
    )
