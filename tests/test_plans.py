"""Tests for physical plan properties that large-scale runs depend on."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from salesmart.operators import marts
from salesmart.operators.geography import add_geography
from salesmart.operators.joins import filter_new_or_updated_rows
from salesmart.plans import queries
from salesmart.plans.silver import get_validated_sales, import_silver
from salesmart.quality import sales
from salesmart.reports import products
from salesmart.scratch import materialize
from salesmart.session import cached, using_settings
from salesmart.sources.inputs import read_silver, read_states
from salesmart.sources.warehouse import Table
from tests.tables import write_data_dir


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def find_shuffles(plan_text: str) -> list[str]:
    return re.findall(r"\bExchange (.*)", plan_text)


def test_geography_uses_broadcast_join_without_shuffle(spark, small_dir, plan):
    plan_text = plan(
        add_geography(read_silver(spark, small_dir), read_states(spark, small_dir))
    )
    assert "BroadcastHashJoin" in plan_text and not find_shuffles(plan_text)


def test_mart_prunes_columns_and_uses_hash_aggregate(spark, small_dir, plan):
    plan_text = plan(marts.top_products(read_silver(spark, small_dir)))
    assert (
        "ReadSchema: struct<produto:string,preco:double,avaliacao:double>" in plan_text
    )
    assert "PushedFilters: [IsNotNull(produto)]" in plan_text
    assert "TakeOrderedAndProject" in plan_text
    assert (plan_text.count("HashAggregate"), len(find_shuffles(plan_text))) == (2, 1)


def test_top_products_per_state_applies_limit_before_shuffle(spark, small_dir, plan):
    plan_text = plan(products.get_top_products_per_state(read_silver(spark, small_dir)))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan_text)


def test_broadcast_semi_join_filters_stored_rows_before_shuffle(spark, plan):
    stored = materialize(
        spark.range(100_000).selectExpr("id AS key", "1 AS age"), "stored"
    )
    batch = materialize(
        spark.range(10).selectExpr("id AS key", "int(id % 2) AS age"), "batch"
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changes = filter_new_or_updated_rows(batch, stored, ["key"], col("age"))
        shuffle_after_semi_join = (
            r"Exchange hash.*\n(.*Project.*\n)?.*BroadcastHashJoin.*Semi"
        )
        assert re.search(shuffle_after_semi_join, plan(changes))
    assert sorted(row.key for row in changes.collect()) == [0, 2, 4, 6, 8]


def test_large_silver_import_does_not_shuffle(
    spark, warehouse, small_dir, plan, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr("salesmart.sources.warehouse._COMPACTED_BYTES", 0)
    monkeypatch.setattr(warehouse, "replace", lambda table, df: written_dfs.append(df))
    import_silver(warehouse, read_silver(spark, small_dir))
    assert [find_shuffles(plan(df)) for df in written_dfs] == [[]]


def test_upsert_does_not_broadcast_keys_of_large_wide_batch(
    spark, warehouse, plan, as_if_large, monkeypatch
):
    extras = [f"CAST(NULL AS VARIANT) AS extra_{n}" for n in range(10)]
    changes = materialize(
        spark.range(5000).selectExpr("md5(string(id)) AS key", *extras), "wide"
    )
    table, written_dfs = Table("silver", "wide"), []
    warehouse.replace(table, changes)
    monkeypatch.setattr("salesmart.operators.joins.BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(warehouse, "replace", lambda table, df: written_dfs.append(df))
    with cached(changes):
        changes.count()
        warehouse.upsert(table, changes, ["key"])
    assert ["Broadcast" in plan(df) for df in written_dfs] == [False]
