"""Tests that jobs produce the same tables when tasks fail mid-run and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from salesmart.plans import gold
from salesmart.reports.products import assign_abc_classes
from salesmart.sources.database import Database
from salesmart.sources.inputs import read_silver
from salesmart.sources.warehouse import Table
from salesmart.sqltext import load_sql
from tests.compare import assert_matches_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it emits its batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_range_partitioned_ranking_is_correct_after_task_retries(spark, small_dir):
    classes = assign_abc_classes(inject_task_failures(read_silver(spark, small_dir)))
    assert_matches_sql(classes.toArrow(), load_sql("product_abc_classes"), small_dir)


def test_partition_and_database_writes_are_idempotent_under_task_retries(
    spark, warehouse
):
    df = spark.range(5000).selectExpr("id", "2024 AS year")
    table = Table("gold", "numbers", ("year",))
    database = Database.embedded(spark)
    for _ in range(2):
        warehouse.replace_partitions(table, inject_task_failures(df))
    database.replace(table.name, inject_task_failures(df))
    for stored in (warehouse.read(table), database.read(spark, table.name)):
        assert sorted(stored.collect()) == df.collect()
