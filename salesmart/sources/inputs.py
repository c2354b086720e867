"""Readers for the four input tables of a data directory, using their declared schemas.

Each table is stored at ``<data_dir>/<name>.parquet``. A warehouse root is also a valid data
directory: its bronze and silver tables, and the state lookup it was built with, are read in place.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from salesmart import schemas
from salesmart.sources.files import SharedPath
from salesmart.sources.states import create_default_states
from salesmart.sources.versions import TableFolder

logger = logging.getLogger(__name__)


def _is_warehouse(spark: SparkSession, data_dir: str) -> bool:
    return SharedPath(spark, f"{data_dir}/bronze/raw_produtos").exists()


def _read_warehouse_table(
    spark: SparkSession, table_path: str, schema: str
) -> DataFrame:
    if not (version := TableFolder(spark, table_path).current()):
        raise FileNotFoundError(f"there is no table at {table_path}")
    return spark.read.schema(schema).parquet(version.path)


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed sales feed responses, one row per file delivery."""
    return spark.read.schema(schemas.PAYLOADS_SCHEMA).parquet(
        f"{data_dir}/api_payloads.parquet"
    )


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON records, one snapshot per load day."""
    if _is_warehouse(spark, data_dir):
        return _read_warehouse_table(
            spark, f"{data_dir}/bronze/raw_produtos", schemas.RAW_RECORDS_SCHEMA
        )
    return spark.read.schema(schemas.RAW_RECORDS_SCHEMA).parquet(
        f"{data_dir}/raw_produtos.parquet"
    )


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned sales without geographic enrichment. Imputed coordinates are read as null."""
    if not _is_warehouse(spark, data_dir):
        return spark.read.schema(schemas.SILVER_SCHEMA).parquet(
            f"{data_dir}/produtos_clean.parquet"
        )
    schema = f"{schemas.SILVER_SCHEMA}, coordenada_aproximada BOOLEAN"
    coordinates = {
        axis: expr(f"if(coordenada_aproximada, NULL, {axis})")
        for axis in ("lat", "lon")
    }
    silver_df = _read_warehouse_table(
        spark, f"{data_dir}/silver/produtos_clean", schema
    )
    return silver_df.withColumns(coordinates).drop("coordenada_aproximada", "ano_mes")


def read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the state lookup table: state code, region and centre coordinates."""
    if not _is_warehouse(spark, data_dir):
        return spark.read.schema(schemas.STATES_SCHEMA).parquet(
            f"{data_dir}/estados.parquet"
        )
    try:
        return _read_warehouse_table(
            spark, f"{data_dir}/silver/estados", schemas.STATES_SCHEMA
        )
    except FileNotFoundError:
        logger.warning(
            "%s was built without geography; using the built-in states", data_dir
        )
        return create_default_states(spark)
