"""Data quality audit entry points that take a data directory."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.dates import utc_now
from salesmart.operators.cleaning import check_purchase_dates
from salesmart.operators.geography import add_geography
from salesmart.plans import gold
from salesmart.quality import sales
from salesmart.sources.inputs import read_bronze, read_silver, read_states
from salesmart.sources.warehouse import Warehouse


def validate_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which load days would pass the strict date validation required for silver."""
    return check_purchase_dates(read_bronze(spark, data_dir))


def coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coordinate quality metrics per state."""
    return sales.audit_coordinates(
        read_silver(spark, data_dir), read_states(spark, data_dir)
    )


def nearest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's reported state with the state inferred from its coordinates."""
    silver_df = read_silver(spark, data_dir)
    states_df = read_states(spark, data_dir)
    return sales.check_states_against_points(silver_df, states_df)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced above four times, or below a quarter of, their product's median."""
    return sales.find_price_outliers(read_silver(spark, data_dir))


def product_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map product names that differ by typos to a canonical spelling."""
    return sales.group_product_names(read_silver(spark, data_dir))


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight gold tables and reconcile each against silver."""
    warehouse = Warehouse.in_scratch(spark)
    silver_df = read_silver(spark, data_dir)
    enriched_df = add_geography(silver_df, read_states(spark, data_dir))
    gold.build_gold(warehouse, enriched_df, gold.ALL_MARTS, utc_now())
    return sales.reconcile_gold(silver_df, gold.read_existing_marts(warehouse))
