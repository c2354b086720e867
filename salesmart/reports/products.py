"""Product reports. The catalogue grows with the data, so they avoid single-partition sorts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, desc, expr, lit, rint, row_number, when

from salesmart.functions.numbers import percentage
from salesmart.functions.sums import exact_mean, exact_sum
from salesmart.operators import ranking
from salesmart.operators.marts import (
    TOP_PRODUCTS,
    compute_product_totals,
    round_measures,
    aggregate_totals,
)
from salesmart.scratch import materialize

STARS = range(1, 6)


def _compute_product_revenue(silver: DataFrame) -> DataFrame:
    return round_measures(
        compute_product_totals(silver).select("produto", "total_vendas")
    )


def rank_products(silver: DataFrame) -> DataFrame:
    """Return each product's revenue, rank, performance tier and share of total product revenue."""
    products = materialize(_compute_product_revenue(silver), "products")
    ranked = ranking.add_average_rank(
        products, "total_vendas", name="ranking_vendas", row_id="produto"
    )
    return ranked.withColumns(
        {
            "categoria_performance": ranking.performance_tier(products, "total_vendas"),
            "participacao_vendas": ranking.share_of_total(products, "total_vendas"),
        }
    )


def assign_abc_classes(
    silver: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products with positive revenue by the cumulative share of higher-ranked products."""
    products = _compute_product_revenue(silver).filter("total_vendas > 0")
    cents = rint(col("total_vendas") * 100)
    running_totals = ranking.add_running_totals(
        products,
        [desc("total_vendas"), "produto"],
        {"products": lit(1), "cents": cents},
    )
    cumulative_cents = col("cents_so_far")
    total_cents = col("cents_overall")
    abc_class = (
        when((cumulative_cents - cents) * 100 < total_cents * a_percent, "A")
        .when((cumulative_cents - cents) * 100 < total_cents * b_percent, "B")
        .otherwise("C")
    )
    return running_totals.select(
        "produto",
        "total_vendas",
        col("products_so_far").alias("posicao"),
        percentage(cumulative_cents, total_cents).alias("participacao_acumulada"),
        abc_class.alias("classe"),
    )


def get_top_products_per_state(
    silver: DataFrame, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each state's top products by revenue, with their shares of the state's revenue.

    Spark applies the limit within each task before shuffling by state.
    """
    sales = silver.filter("estado IS NOT NULL AND produto IS NOT NULL")
    columns = ("produto", "total_vendas", "qtd_vendas")
    totals = round_measures(
        aggregate_totals(sales, "estado", "produto").select("estado", *columns)
    )
    products = materialize(totals, "state-products")
    by_revenue = Window.partitionBy("estado").orderBy(desc("total_vendas"), "produto")
    ranked = products.withColumn("posicao", row_number().over(by_revenue))
    state_totals = products.groupBy("estado").agg(
        exact_sum("total_vendas").alias("state_revenue")
    )
    share = percentage(col("total_vendas"), col("state_revenue")).alias(
        "participacao_vendas"
    )
    top_products = ranked.filter(col("posicao") <= limit)
    return top_products.join(state_totals, "estado").select(
        "estado", "posicao", *columns, share
    )


def count_ratings(silver: DataFrame) -> DataFrame:
    """Count each product's one- to five-star, other and missing ratings, and compute the mean."""
    rating = col("avaliacao")
    return (
        silver.filter("produto IS NOT NULL")
        .groupBy("produto")
        .agg(
            *(
                expr(f"count_if(avaliacao = {stars}) AS nota_{stars}")
                for stars in STARS
            ),
            count_if(~rating.isin(*STARS)).alias("outras"),
            count_if(rating.isNull()).alias("sem_nota"),
            exact_mean("avaliacao").alias("avaliacao_media"),
        )
    )
