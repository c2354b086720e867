"""Test snapshot comparisons and month-over-month reports on cases that can be verified by hand."""

from datetime import date

from salesmart.history import snapshots
from salesmart.reports import prices, sellers
from salesmart.sqltext import load_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_bronze_df,
    make_record,
    make_silver_df,
)

DAY_4 = date(2024, 3, 5)
JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)
APRIL = date(2024, 4, 15)


def test_version_spans_calendar_gaps_and_closes_when_record_is_missing(spark):
    unchanged = make_record()
    updated = make_record(produto="b")
    reappearing = make_record(produto="c")
    bronze_df = make_bronze_df(
        spark,
        {
            DAY_1: [unchanged, updated, reappearing],
            DAY_2: [
                make_record(produto=" MESA", preco="1e2"),
                make_record(produto="b", preco=None),
            ],
            DAY_3: [unchanged, reappearing],
        },
    )
    assert_same_rows(
        snapshots.list_versions(bronze_df)
        .select("produto", "valido_de", "valido_ate")
        .collect(),
        [
            ("Mesa", DAY_1, None),
            ("B", DAY_1, DAY_2),
            ("B", DAY_2, DAY_3),
            ("C", DAY_1, DAY_2),
            ("C", DAY_3, None),
        ],
    )
    assert_same_rows(
        snapshots.list_changes(bronze_df)
        .select("produto", "data_particao", "mudanca")
        .collect(),
        [
            ("B", DAY_2, "changed"),
            ("B", DAY_3, "removed"),
            ("C", DAY_2, "removed"),
            ("C", DAY_3, "added"),
        ],
    )
    assert snapshots.arrival_delays(bronze_df).isEmpty()


def test_completeness_flags_incomplete_snapshot_but_not_sliding_window(spark):
    def make_sales(first_day: int, last_day: int, num_products: int = 10) -> list:
        days = range(first_day, last_day + 1)
        return [
            make_record(produto=f"p{p}", data_compra=f"{d}/2/2024")
            for d in days
            for p in range(num_products)
        ]

    outlier = make_record(data_compra="1/1/2020")
    sales_by_day = {
        DAY_1: [*make_sales(1, 20), outlier],
        DAY_2: make_sales(2, 21),
        DAY_3: make_sales(4, 23, num_products=5),
        DAY_4: make_sales(5, 24, num_products=5),
        date(2024, 3, 6): [make_record(data_compra=None)],
        date(2024, 3, 7): [make_record(data_compra="ontem")],
        date(2024, 3, 8): make_sales(8, 27),
    }
    assert sorted(
        snapshots.check_completeness(make_bronze_df(spark, sales_by_day)).collect()
    ) == [
        (DAY_1, None, 0, 0, None, False),
        (DAY_2, DAY_1, 190, 0, 0, False),
        (DAY_3, DAY_2, 180, 90, 50, True),
        (DAY_4, DAY_2, 170, 85, 50, True),
        (date(2024, 3, 6), DAY_2, 160, 160, 100, True),
        (date(2024, 3, 7), DAY_2, 150, 150, 100, True),
        (date(2024, 3, 8), DAY_2, 140, 0, 0, False),
    ]


def test_completeness_flags_incomplete_snapshots_in_sample_data(spark, medium_dir):
    table_path = f"{medium_dir}/raw_produtos_recentes.parquet"
    results = snapshots.check_completeness(spark.read.parquet(table_path)).toArrow()
    statement = f"WITH raw_produtos AS (FROM '{table_path}') FROM ({load_sql('snapshot_completeness')})"
    assert_matches_sql(results, statement, medium_dir)
    assert {*results["incompleto"].to_pylist()} == {True, False}


def make_category_sales_df(spark, *sales: tuple):
    rows = [
        {"categoria": "C", "produto": p, "data_compra": d, "preco": x}
        for p, d, x in sales
    ]
    return make_silver_df(spark, rows)


def test_revenue_bridge_reconciles_consecutive_months(spark):
    silver_df = make_category_sales_df(
        spark,
        ("Kept", JANUARY, 10),
        ("Lost", JANUARY, 7),
        *[("Kept", FEBRUARY, 11)] * 3,
        ("New", FEBRUARY, 5),
        ("Kept", APRIL, 12),
    )
    assert sorted(
        prices.compute_revenue_bridge(silver_df).drop("categoria").collect()
    ) == [
        ("2024-01", 0, 0, 0, 17, 0, 17),
        ("2024-02", 17, 20, 3, 5, -7, 38),
        ("2024-03", 38, 0, 0, 0, -38, 0),
        ("2024-04", 0, 0, 0, 12, 0, 12),
    ]


def test_price_index_ignores_product_mix(spark):
    silver_df = make_category_sales_df(
        spark,
        *[("Cheap", JANUARY, 10)] * 9,
        ("Dear", JANUARY, 1000),
        ("Cheap", FEBRUARY, 11),
        *[("Dear", FEBRUARY, 1100)] * 9,
        ("New", FEBRUARY, 9999),
        ("Cheap", APRIL, 50),
    )
    assert sorted(
        prices.compute_price_index(silver_df).drop("categoria").collect()
    ) == [
        ("2024-01", 0, None, 100),
        ("2024-02", 2, 10, 110),
        ("2024-04", 0, None, 110),
    ]


def test_retention_counts_calendar_months_since_first_sale(spark):
    activity = [
        ("Ana", JANUARY),
        ("Bia", JANUARY),
        ("Ana", FEBRUARY),
        ("Caio", FEBRUARY),
    ]
    silver_df = make_silver_df(
        spark, [{"vendedor": name, "data_compra": day} for name, day in activity]
    )
    cohorts_df = sellers.compute_cohort_retention(silver_df).select(
        "coorte", "meses", "retencao"
    )
    expected = [("2024-01", 0, 100), ("2024-01", 1, 50), ("2024-02", 0, 100)]
    assert sorted(cohorts_df.collect()) == expected
