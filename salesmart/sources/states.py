"""Read and write a warehouse's state lookup table, with a built-in default."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.literals import literal_table
from salesmart.operators.geography import collect_state_rows
from salesmart.schemas import STATES_SCHEMA
from salesmart.sources.warehouse import Table, Warehouse

STATES_TABLE = Table("silver", "estados")

# State code, region, and the fallback latitude and longitude used for invalid coordinates.
BRAZILIAN_STATES = (
    ("AC", "Norte", -8.77, -70.55),
    ("AL", "Nordeste", -9.71, -35.73),
    ("AM", "Norte", -3.07, -61.66),
    ("AP", "Norte", 1.41, -51.77),
    ("BA", "Nordeste", -12.96, -38.51),
    ("CE", "Nordeste", -3.71, -38.54),
    ("DF", "Centro-Oeste", -15.83, -47.86),
    ("ES", "Sudeste", -19.19, -40.34),
    ("GO", "Centro-Oeste", -16.64, -49.31),
    ("MA", "Nordeste", -2.55, -44.30),
    ("MG", "Sudeste", -18.10, -44.38),
    ("MS", "Centro-Oeste", -20.51, -54.54),
    ("MT", "Centro-Oeste", -12.64, -55.42),
    ("PA", "Norte", -5.53, -52.29),
    ("PB", "Nordeste", -7.06, -35.55),
    ("PE", "Nordeste", -8.28, -35.07),
    ("PI", "Nordeste", -8.28, -43.68),
    ("PR", "Sul", -24.89, -51.55),
    ("RJ", "Sudeste", -22.84, -43.15),
    ("RN", "Nordeste", -5.22, -36.52),
    ("RO", "Norte", -11.22, -62.80),
    ("RR", "Norte", 1.99, -61.33),
    ("RS", "Sul", -30.01, -51.22),
    ("SC", "Sul", -27.33, -49.44),
    ("SE", "Nordeste", -10.90, -37.07),
    ("SP", "Sudeste", -23.55, -46.64),
    ("TO", "Norte", -10.25, -48.25),
)


def create_default_states(spark: SparkSession) -> DataFrame:
    """Return ``BRAZILIAN_STATES`` as a DataFrame with the ``estados`` table schema."""
    return literal_table(spark, BRAZILIAN_STATES, STATES_SCHEMA)


def read_states_or_default(warehouse: Warehouse) -> DataFrame:
    """Return the state lookup the warehouse was built with, or the default if none is stored."""
    if not warehouse.exists(STATES_TABLE):
        return create_default_states(warehouse.spark)
    return literal_table(
        warehouse.spark, collect_state_rows(warehouse.read(STATES_TABLE)), STATES_SCHEMA
    )


def write_states(warehouse: Warehouse, states: DataFrame) -> None:
    """Write the state lookup, if new or changed, alongside the silver table built with it."""
    lookup_df = states.select("uf", "regiao", "lat", "lon")
    table_exists = warehouse.exists(STATES_TABLE)
    if not table_exists or collect_state_rows(
        warehouse.read(STATES_TABLE)
    ) != collect_state_rows(lookup_df):
        warehouse.replace(STATES_TABLE, lookup_df.coalesce(1))
