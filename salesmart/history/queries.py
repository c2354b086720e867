"""Snapshot comparison queries that read their input from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.history import snapshots
from salesmart.schemas import SALE_KEY
from salesmart.sources.inputs import read_bronze
from salesmart.sources.warehouse import Table, Warehouse

VERSIONS = Table("silver", "versoes_de_vendas")


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales added, removed or changed in each snapshot."""
    return snapshots.list_changes(read_bronze(spark, data_dir))


def sale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales version history and return each version's validity period and main fields."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.replace(VERSIONS, snapshots.list_versions(read_bronze(spark, data_dir)))
    version_cols = ("versao", "valido_de", "valido_ate")
    return warehouse.read(VERSIONS).select(
        *SALE_KEY,
        *version_cols,
        "bronze_id",
        "categoria",
        "preco",
        "frete",
        "avaliacao"
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between a purchase and its first appearance in the feed."""
    return snapshots.arrival_delays(read_bronze(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each month's revenue changed between snapshots."""
    return snapshots.restated_revenue(read_bronze(spark, data_dir))


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid but incomplete snapshots by comparing each with the last complete one."""
    return snapshots.check_completeness(read_bronze(spark, data_dir))
