"""Approximate aggregates that use small mergeable sketches to avoid shuffling the catalogue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from salesmart.functions.dates import NO_MONTH, month_label, month_start

PERCENTILES = (25, 50, 75, 95, 99)

# 2**14 HyperLogLog buckets take 16 kB and give a standard error of 0.8 percent.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def build_monthly_sketches(silver: DataFrame) -> DataFrame:
    """Compute the exact sales count and HLL sketches of products and sellers per purchase month."""

    def build_sketch(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        hashed_value = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed_value, _HLL_BITS)

    return (
        silver.groupBy(month_start("data_compra").alias("ano_mes"))
        .agg(
            count("*").alias("total_pedidos"),
            build_sketch("produto").alias("produtos"),
            build_sketch("vendedor").alias("vendedores"),
        )
        .withColumn("ano_mes", month_label("ano_mes"))
    )


def estimate_distinct_per_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct products and sellers per month, year and ``total``."""
    year_sql = (
        f"CASE WHEN ano_mes != '{NO_MONTH}' THEN left(ano_mes, length(ano_mes) - 3) END"
    )
    periods = expr(f"array_compact(array(ano_mes, {year_sql}, 'total'))")
    return (
        sketches.withColumn("periodo", explode(periods))
        .groupBy("periodo")
        .agg(
            F.sum("total_pedidos").alias("total_pedidos"),
            hll_sketch_estimate(hll_union_agg("produtos")).alias("total_produtos"),
            hll_sketch_estimate(hll_union_agg("vendedores")).alias("total_vendedores"),
        )
    )


def estimate_price_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate price and freight percentiles per category."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        silver.filter("categoria IS NOT NULL")
        .unpivot("categoria", ["preco", "frete"], "medida", "amount")
        .filter("amount IS NOT NULL")
        .groupBy("categoria", "medida")
        .agg(
            count("*").alias("quantidade"),
            lit(list(percentiles)).alias("percentil"),
            percentile_approx("amount", fractions, _QUANTILE_ACCURACY).alias("valor"),
        )
    )
    return quantiles_df.select(
        "categoria", "medida", "quantidade", inline(arrays_zip("percentil", "valor"))
    ).select("categoria", "medida", "percentil", "quantidade", "valor")


def find_frequent_products(silver: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all products with at least ``min_share`` of sales, and none below half that share.

    Each task keeps a frequent-items sketch of ``sketch_size`` entries, with a count error of at
    most ``3.5 / sketch_size`` of all sales. That is under a quarter of ``min_share``, so a
    threshold of ``0.75 * min_share`` satisfies both guarantees.
    """
    sketch_size = round(20 / min_share)
    num_candidates = round(2 / min_share)
    return (
        silver.filter("produto IS NOT NULL")
        .selectExpr(
            f"approx_top_k(produto, {num_candidates}, {sketch_size}) AS top",
            "count(*) AS total_pedidos",
        )
        .select(inline("top").alias("produto", "pedidos_estimados"), "total_pedidos")
        .filter(col("pedidos_estimados") >= col("total_pedidos") * min_share * 0.75)
    )
