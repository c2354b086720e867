"""Entry points that build each report from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.dates import utc_now
from salesmart.operators.geography import add_geography
from salesmart.plans.gold import write_gold_table
from salesmart.reports import (
    breakdowns,
    estimates,
    maps,
    origins,
    prices,
    products,
    sellers,
    trends,
)
from salesmart.sources.inputs import read_silver, read_states
from salesmart.sources.warehouse import Table, Warehouse

CUBE_TABLE = Table("gold", "cubo_vendas")
MONTHLY_SKETCHES_TABLE = Table("gold", "resumos_mensais")


def _write_and_read_gold(table: Table, rows: DataFrame) -> DataFrame:
    warehouse = Warehouse.in_scratch(rows.sparkSession)
    write_gold_table(warehouse, table, rows, utc_now())
    return warehouse.read(table).drop("atualizado_em")


def product_rank_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rank, performance tier and revenue share."""
    return products.rank_products(read_silver(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue."""
    return products.assign_abc_classes(read_silver(spark, data_dir))


def top_products_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top 20 products by revenue."""
    return products.get_top_products_per_state(read_silver(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating distribution and mean rating."""
    return products.count_ratings(read_silver(spark, data_dir))


def seller_recent_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's recent sales with all their earlier sales."""
    return sellers.compute_seller_growth(read_silver(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's KPIs and main category."""
    return sellers.build_scorecards(read_silver(spark, data_dir))


def seller_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading seller and market concentration per category and month."""
    return sellers.compute_market_concentration(read_silver(spark, data_dir))


def seller_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seller retention by monthly cohort."""
    return sellers.compute_cohort_retention(read_silver(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all totals and subtotals by month, category, state and payment type in gold."""
    return _write_and_read_gold(
        CUBE_TABLE, breakdowns.build_cube(read_silver(spark, data_dir))
    )


def region_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales at country, region and state level."""
    return breakdowns.build_region_drilldown(
        read_silver(spark, data_dir), read_states(spark, data_dir)
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly sales by payment type."""
    return breakdowns.compute_payment_mix(read_silver(spark, data_dir))


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's month-over-month and year-over-year revenue growth."""
    return trends.compute_category_growth(read_silver(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's monthly revenue change into volume, price and product range effects."""
    return prices.compute_revenue_bridge(read_silver(spark, data_dir))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a like-for-like price index per category, unaffected by changes in product mix."""
    return prices.compute_price_index(read_silver(spark, data_dir))


def rolling_state_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's trailing 30-day revenue for every calendar day."""
    return trends.compute_trailing_state_revenue(read_silver(spark, data_dir))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight and ratings by distance from the shipping origin."""
    enriched_sales = add_geography(
        read_silver(spark, data_dir), read_states(spark, data_dir)
    )
    return maps.aggregate_freight_by_distance_band(enriched_sales)


def sales_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per map cell at three zoom levels."""
    return maps.build_heatmap(read_silver(spark, data_dir))


def sales_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high-volume map cells, regardless of state boundaries."""
    return maps.find_hotspots(read_silver(spark, data_dir))


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster demand into delivery zones, seeded with one zone per state."""
    return maps.cluster_demand_zones(
        read_silver(spark, data_dir), read_states(spark, data_dir)
    )


def best_shipping_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's optimal shipping origin, with current and optimised mean distances."""
    return origins.find_optimal_origins(
        read_silver(spark, data_dir), read_states(spark, data_dir)
    )


def approx_distinct_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per month and estimate distinct products and sellers from the sketches."""
    sketches = _write_and_read_gold(
        MONTHLY_SKETCHES_TABLE,
        estimates.build_monthly_sketches(read_silver(spark, data_dir)),
    )
    return estimates.estimate_distinct_per_period(sketches)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price and freight percentiles, which are robust to outliers."""
    return estimates.estimate_price_quantiles(read_silver(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with at least 0.5% of all sales, in a single pass with bounded memory."""
    return estimates.find_frequent_products(read_silver(spark, data_dir))
