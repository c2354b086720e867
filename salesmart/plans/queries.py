"""Batch job entry points that take a data directory.

Each function runs its job on the input tables in a scratch warehouse and returns the stored output.
A run that fails validation or has no input returns an empty DataFrame.
"""

import logging
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, when
from pyspark.sql.types import StructType

from salesmart import schemas
from salesmart.functions.dates import utc_now, to_timestamp_ntz
from salesmart.functions.numbers import parse_number
from salesmart.functions.sums import total
from salesmart.literals import literal_table
from salesmart.operators.cleaning import (
    string_field_or_null,
    parse_documents,
    extract_raw_fields,
)
from salesmart.operators.documents import unpivot_extra_columns
from salesmart.operators.geography import add_geography
from salesmart.operators.joins import join_salted
from salesmart.plans import gold, quarantine, silver
from salesmart.scratch import materialize, new_scratch_path
from salesmart.sources.database import Database
from salesmart.sources.inputs import (
    read_bronze,
    read_payloads,
    read_silver,
    read_states,
)
from salesmart.sources.landing import land_payloads, read_landed_records
from salesmart.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

STATE_DASHBOARD_SQL = """
    SELECT estado, sales.total_vendas, sales.qtd_vendas,
           map.regiao, map.latitude, map.longitude, map.ranking_vendas, map.categoria_performance,
           leaders.participacao_vendas
    FROM mart_performance_estado AS sales
    LEFT JOIN mart_vendas_geografico AS map USING (estado)
    LEFT JOIN kpis_top_estados AS leaders USING (estado)
"""

_SALES_SCHEMA = f"bronze_id BIGINT, {schemas.SALE_SCHEMA}"
_GOLD_SUMMARY_COLUMNS = ("tabela", "chave", "total_vendas", "quantidade")


def _read_table_or_empty(warehouse: Warehouse, table: Table, schema: str) -> DataFrame:
    return warehouse.read(table, if_absent=schema).select(
        StructType.fromDDL(schema).names
    )


def _read_gold_overview(warehouse: Warehouse) -> DataFrame:
    return gold.build_overview(warehouse.spark, gold.read_existing_marts(warehouse))


def _read_silver_with_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_geography(read_silver(spark, data_dir), read_states(spark, data_dir))


def _compute_table_stats(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return the row count and revenue of each existing table. Revenue is null for bronze."""
    revenue_by_layer = {
        "bronze": lit(None).cast("double"),
        "silver": total("preco"),
        "gold": total("total_vendas"),
    }
    table_stats = (
        warehouse.read(table).agg(
            lit(table.layer), lit(table.name), count("*"), revenue_by_layer[table.layer]
        )
        for table in tables
        if warehouse.exists(table)
    )
    schema = "camada STRING, tabela STRING, linhas BIGINT, total_vendas DOUBLE"
    return reduce(
        DataFrame.union, table_stats, literal_table(warehouse.spark, [], schema)
    )


# Landing and bronze


# Silver


def _build_latest_day_silver(
    spark: SparkSession, data_dir: str, **options
) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    bronze_df = read_bronze(spark, data_dir)
    try:
        load_day = silver.get_latest_load_day(bronze_df)
        silver.build_silver(warehouse, bronze_df, load_day, utc_now(), **options)
    except silver.MalformedDates as error:
        logger.warning("silver refused: %s", error)
    return warehouse


def silver_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten, cast, clean and deduplicate the latest bronze load day into silver."""
    return _read_table_or_empty(
        _build_latest_day_silver(spark, data_dir), silver.SILVER_TABLE, _SALES_SCHEMA
    )


def silver_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the latest load day, with repaired coordinates, region and distance."""
    warehouse = _build_latest_day_silver(
        spark, data_dir, states=read_states(spark, data_dir)
    )
    return _read_table_or_empty(
        warehouse, silver.SILVER_TABLE, f"{_SALES_SCHEMA}, {schemas.GEOGRAPHY_SCHEMA}"
    )


def silver_open_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver with a column per undeclared JSON key and return those columns unpivoted."""
    warehouse = _build_latest_day_silver(spark, data_dir, keep_extras=True)
    return unpivot_extra_columns(
        warehouse.read(silver.SILVER_TABLE, if_absent=_SALES_SCHEMA)
    )


def backfill_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a silver snapshot with geography for each load day that passes date validation."""
    warehouse = Warehouse.in_scratch(spark)
    bronze_df = read_bronze(spark, data_dir)
    states_df = read_states(spark, data_dir)
    silver.backfill_silver(warehouse, bronze_df, states_df, utc_now())
    schema = f"data_particao DATE, {_SALES_SCHEMA}, {schemas.GEOGRAPHY_SCHEMA}"
    return _read_table_or_empty(warehouse, silver.SILVER_HISTORY_TABLE, schema)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all load days leniently and report whether each record was kept or why it was not."""
    warehouse = Warehouse.in_scratch(spark)
    quarantine.quarantine_bronze(warehouse, read_bronze(spark, data_dir), utc_now())
    accepted_df = warehouse.read(quarantine.ACCEPTED_TABLE).selectExpr(
        "bronze_id AS id",
        "data_particao",
        "'kept' AS destino",
        "bronze_id AS id_mantido",
    )
    return accepted_df.union(
        warehouse.read(quarantine.QUARANTINE_TABLE).select(accepted_df.columns)
    )


def _create_warehouse_with_silver(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    silver.import_silver(warehouse, read_silver(spark, data_dir))
    return warehouse


def upgrade_silver_to_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add geography columns to an existing silver table that lacks them."""
    warehouse = _create_warehouse_with_silver(spark, data_dir)
    silver.upgrade_silver_to_geo(warehouse, read_states(spark, data_dir))
    schema = f"bronze_id BIGINT, estado STRING, lat DOUBLE, lon DOUBLE, {schemas.GEOGRAPHY_SCHEMA}"
    return _read_table_or_empty(warehouse, silver.SILVER_TABLE, schema)


def _get_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze_df = read_bronze(spark, data_dir)
    try:
        sales_df = silver.get_validated_sales(
            bronze_df, silver.get_latest_load_day(bronze_df)
        )
    except silver.MalformedDates as error:
        logger.warning("nothing to merge: %s", error)
        sales_df = None
    return literal_table(spark, [], _SALES_SCHEMA) if sales_df is None else sales_df


# Gold


def _build_gold_warehouse(sales: DataFrame, marts: Sequence[gold.Mart]) -> Warehouse:
    warehouse = Warehouse.in_scratch(sales.sparkSession)
    gold.build_gold(warehouse, sales, marts, utc_now())
    return warehouse


def _build_gold_warehouse_with_empty_tables(
    sales: DataFrame, marts: Sequence[gold.Mart]
) -> Warehouse:
    """Like ``_build_gold_warehouse``, but declare empty tables when silver has no rows."""
    warehouse = _build_gold_warehouse(sales, marts)
    for mart in marts:
        if not warehouse.exists(mart.table):
            warehouse.declare(mart.table, mart.build(sales).schema.toDDL())
    return warehouse


def _build_and_read_mart(sales: DataFrame, mart: gold.Mart) -> DataFrame:
    return (
        _build_gold_warehouse_with_empty_tables(sales, [mart])
        .read(mart.table)
        .drop("atualizado_em")
    )


def mart_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, mean price, sales count and mean rating per category."""
    return _build_and_read_mart(read_silver(spark, data_dir), gold.CATEGORY_SALES_MART)


def mart_sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, sales count, mean rating and mean freight per state."""
    return _build_and_read_mart(read_silver(spark, data_dir), gold.STATE_SALES_MART)


def mart_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish revenue, sales count and mean rating per purchase month."""
    return _build_and_read_mart(read_silver(spark, data_dir), gold.MONTHLY_SALES_MART)


def mart_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 20 products by revenue."""
    return _build_and_read_mart(read_silver(spark, data_dir), gold.TOP_PRODUCTS_MART)


def geo_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each state's map metrics, rank and performance tier."""
    return _build_and_read_mart(
        _read_silver_with_geography(spark, data_dir), gold.GEO_SALES_MART
    )


def kpi_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the headline KPIs as a single row."""
    return _build_and_read_mart(read_silver(spark, data_dir), gold.HEADLINE_KPIS_MART)


def kpi_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 10 states with their revenue shares."""
    return _build_and_read_mart(read_silver(spark, data_dir), gold.TOP_STATES_MART)


def kpi_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each category's revenue share, in descending order."""
    categories_df = _build_and_read_mart(
        read_silver(spark, data_dir), gold.CATEGORY_SHARES_MART
    )
    return categories_df.orderBy(desc("total_vendas"), "categoria")


def sales_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four sales marts in one job and return their rows."""
    return _read_gold_overview(
        _build_gold_warehouse(read_silver(spark, data_dir), gold.SALES_MARTS)
    ).select(*_GOLD_SUMMARY_COLUMNS)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three KPI tables in one job and return their rows."""
    warehouse = _build_gold_warehouse(read_silver(spark, data_dir), gold.KPI_MARTS)
    return _read_gold_overview(warehouse).select(
        *_GOLD_SUMMARY_COLUMNS, "participacao_vendas"
    )


def gold_state_dashboard(
    spark: SparkSession, data_dir: str, question: str = STATE_DASHBOARD_SQL
) -> DataFrame:
    """Publish the three state-level gold tables and run the SQL in ``question`` on them only."""
    marts = (gold.STATE_SALES_MART, gold.GEO_SALES_MART, gold.TOP_STATES_MART)
    return gold.query_gold(
        _build_gold_warehouse_with_empty_tables(
            _read_silver_with_geography(spark, data_dir), marts
        ),
        question,
    )


# End-to-end runs


def refresh_empty_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the day after the latest bronze load day, building the marts from unchanged silver."""
    warehouse = _create_warehouse_with_silver(spark, data_dir)
    bronze_df = read_bronze(spark, data_dir)
    run_time = utc_now()
    load_day = (silver.get_latest_load_day(bronze_df) or run_time.date()) + timedelta(
        days=1
    )
    silver_rows_written = silver.build_silver(warehouse, bronze_df, load_day, run_time)
    gold.build_gold(
        warehouse, warehouse.read(silver.SILVER_TABLE), gold.SALES_MARTS, run_time
    )
    stats_df = _compute_table_stats(
        warehouse, [silver.SILVER_TABLE, *(mart.table for mart in gold.SALES_MARTS)]
    )
    rows_written = when(col("camada") == "silver", silver_rows_written).otherwise(
        col("linhas")
    )
    return stats_df.select(
        "tabela", rows_written.alias("linhas_escritas"), "linhas", "total_vendas"
    )


# Dashboard database
