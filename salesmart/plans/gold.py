"""Gold layer: aggregate tables for dashboards, each written as a full refresh."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from salesmart.functions.dates import to_timestamp_ntz
from salesmart.literals import literal_table
from salesmart.operators import marts
from salesmart.session import cached, clone_session, run_concurrently
from salesmart.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """Definition of a gold table and the transformation that builds it from silver.

    ``key`` names the key column, if any, and ``count`` names the sales count column. ``rereads``
    returns an aggregation that ``build`` reads more than once and that should be cached.
    """

    name: str
    build: Callable[[DataFrame], DataFrame]
    key: str | None
    count: str = "qtd_vendas"
    rereads: Callable[[DataFrame], DataFrame] | None = None

    @property
    def table(self) -> Table:
        return Table("gold", self.name)


CATEGORY_SALES_MART = Mart(
    "mart_vendas_categoria", marts.sales_by_category, "categoria"
)
STATE_SALES_MART = Mart("mart_performance_estado", marts.sales_by_state, "estado")
MONTHLY_SALES_MART = Mart("mart_vendas_temporal", marts.sales_by_month, "ano_mes")
TOP_PRODUCTS_MART = Mart("mart_top_produtos", marts.top_products, "produto")
GEO_SALES_MART = Mart(
    "mart_vendas_geografico", marts.sales_on_map, "estado", rereads=marts.map_totals
)
HEADLINE_KPIS_MART = Mart(
    "kpis_dashboard", marts.headline_kpis, None, "total_pedidos", marts.daily_totals
)
TOP_STATES_MART = Mart(
    "kpis_top_estados", marts.top_states, "estado", "qtd_pedidos", marts.state_totals
)
CATEGORY_SHARES_MART = Mart(
    "kpis_categorias",
    marts.ranked_categories,
    "categoria",
    "qtd_pedidos",
    marts.category_totals,
)

SALES_MARTS = (
    CATEGORY_SALES_MART,
    STATE_SALES_MART,
    MONTHLY_SALES_MART,
    TOP_PRODUCTS_MART,
)
GEO_MARTS = (GEO_SALES_MART,)
KPI_MARTS = (HEADLINE_KPIS_MART, TOP_STATES_MART, CATEGORY_SHARES_MART)
ALL_MARTS = SALES_MARTS + GEO_MARTS + KPI_MARTS
_ROLLUP_MARTS = (CATEGORY_SALES_MART, STATE_SALES_MART, MONTHLY_SALES_MART)

_OVERVIEW_SCHEMA = (
    "tabela STRING, chave STRING, total_vendas DOUBLE, quantidade BIGINT, avaliacao_media DOUBLE, "
    "preco_medio DOUBLE, frete_medio DOUBLE, participacao_vendas DOUBLE"
)


@contextmanager
def shared_groupings(silver: DataFrame, tables: Sequence[Mart]) -> Iterator[None]:
    """Cache the aggregations that ``tables`` reuse. Spark uses the cache in any matching plan."""
    with ExitStack() as stack:
        for mart in tables:
            if mart.rereads:
                stack.enter_context(cached(mart.rereads(silver)))
        if TOP_PRODUCTS_MART in tables and HEADLINE_KPIS_MART in tables:
            stack.enter_context(cached(marts.compute_product_totals(silver)))
        yield


def write_gold_table(
    warehouse: Warehouse, table: Table, df: DataFrame, run_time: datetime
) -> None:
    """Overwrite a gold table, adding the run timestamp as ``atualizado_em``."""
    warehouse.replace(table, df.withColumn("atualizado_em", to_timestamp_ntz(run_time)))


def write_marts(
    warehouse: Warehouse,
    silver: DataFrame,
    tables: Sequence[Mart],
    run_time: datetime,
    *,
    subtotals: DataFrame | None = None,
) -> int:
    """Write the marts as ``build_gold`` does, for callers already inside ``shared_groupings``."""
    rollup_source = silver if subtotals is None else subtotals
    if rollup_source.isEmpty():
        logger.warning("silver is empty; the gold tables stay as they are")
        return 0

    def write_mart(mart: Mart) -> None:
        df = mart.build(rollup_source if mart in _ROLLUP_MARTS else silver)
        write_gold_table(warehouse, mart.table, df, run_time)

    run_concurrently(warehouse.spark, write_mart, tables)
    logger.info("built %s", ", ".join(mart.name for mart in tables))
    return len(tables)


def build_gold(
    warehouse: Warehouse,
    silver: DataFrame,
    tables: Sequence[Mart],
    run_time: datetime,
    *,
    subtotals: DataFrame | None = None,
) -> int:
    """Rebuild all ``tables`` from silver and return the number written, or 0 if silver is empty.

    If ``subtotals`` is given, the category, state and monthly marts are rolled up from it instead
    of each scanning silver. It should be the cached result of ``compute_monthly_subtotals(silver)``.
    """
    with shared_groupings(silver, tables):
        return write_marts(warehouse, silver, tables, run_time, subtotals=subtotals)


def read_existing_marts(
    warehouse: Warehouse, tables: Sequence[Mart] = ALL_MARTS
) -> dict[Mart, DataFrame]:
    """Return a DataFrame for each mart in ``tables`` that exists in the warehouse."""
    return {
        mart: warehouse.read(mart.table)
        for mart in tables
        if warehouse.exists(mart.table)
    }


def build_overview(
    spark: SparkSession, mart_dfs: Mapping[Mart, DataFrame]
) -> DataFrame:
    """Union gold tables into a common schema, keyed by ``tabela`` and ``chave``.

    The single headline KPI row has the key ``total``. Measures missing from a table are null.
    """
    overview = literal_table(spark, [], _OVERVIEW_SCHEMA)
    overview_cols = overview.columns
    for mart, df in mart_dfs.items():
        labelled = df.withColumns(
            {
                "tabela": lit(mart.name),
                "chave": col(mart.key) if mart.key else lit("total"),
                "quantidade": col(mart.count),
            }
        )
        common_cols = [column for column in labelled.columns if column in overview_cols]
        overview = overview.unionByName(
            labelled.select(*common_cols), allowMissingColumns=True
        )
    return overview


def query_gold(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a SQL query, resolving unqualified table names against the gold namespace."""
    warehouse.register_all()
    session = clone_session(warehouse.spark)
    session.catalog.setCurrentDatabase(warehouse.create_namespace("gold"))
    return session.sql(query)
