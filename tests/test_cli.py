"""Tests for the CLI commands, invoked as a scheduler would invoke them."""

import json

import pytest

from salesmart import cli
from salesmart.plans.silver import SILVER_TABLE, SILVER_HISTORY_TABLE
from salesmart.quality.queries import coordinate_quality, validate_purchase_dates
from salesmart.session import using_settings
from salesmart.sources.database import Database
from salesmart.sources.inputs import read_states
from salesmart.streaming.totals import WEEKLY_SALES_TABLE
from tests.tables import (
    DAY_1,
    DAY_2,
    DAY_3,
    STATES,
    make_record,
    make_silver_df,
    make_states_df,
)


@pytest.fixture
def landing(tmp_path) -> str:
    sales_by_day = {
        DAY_1: [
            make_record(lat=99),
            make_record(produto="cama", data_compra="5/1/2024", Cupom="X"),
        ],
        DAY_2: [make_record(preco=7)],
        DAY_3: [make_record(data_compra="ontem")],
    }
    for day, sales in sales_by_day.items():
        snapshot_dir = tmp_path / "landing" / str(day) / f"{day:%Y%m%d}T000000.000000"
        snapshot_dir.mkdir(parents=True)
        (snapshot_dir / "1.json").write_text(json.dumps(sales))
    return str(tmp_path / "landing")


@pytest.fixture
def command(spark, warehouse, capsys):
    def run(*args: object) -> tuple[int, str]:
        warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
        exit_code = cli.run(spark, cli.parse_args([*map(str, args), *warehouse_args]))
        return exit_code, capsys.readouterr().out

    return run


def test_refresh_query_audit_and_publish(spark, warehouse, command, landing):
    exit_code, report = command(
        "refresh", "--landing", landing, "--day", DAY_1, "--keep-extras"
    )
    assert (exit_code, *json.loads(report).values()) == (
        0,
        "2024-03-01",
        "ok",
        2,
        2,
        4,
        1,
        3,
        0,
        None,
    )
    assert (
        command("refresh", "--landing", landing, "--day", DAY_3)[0] == cli.EXIT_REJECTED
    )
    assert (
        command("refresh", "--landing", landing, "--day", "2030-01-01")[0]
        == cli.EXIT_REJECTED
    )
    assert "|200.0" in command("sql", "SELECT total_vendas FROM kpis_dashboard")[1]

    coordinate_stats_df = coordinate_quality(spark, warehouse.root).select(
        "estado", "validas", "reparadas"
    )
    assert coordinate_stats_df.collect() == [("Sp", 1, 1)]
    date_checks_df = validate_purchase_dates(spark, warehouse.root).select(
        "data_particao", "aprovado"
    )
    assert dict(date_checks_df.collect()) == {DAY_1: True, DAY_3: False}

    database = Database.embedded(spark)
    with using_settings(spark, {"spark.salesmart.jdbc.url": database.url}):
        assert len(json.loads(command("publish", "--with-silver")[1])["tabelas"]) == 9
    assert {row.Cupom for row in database.read(spark, SILVER_TABLE.name).collect()} == {
        "X",
        None,
    }


def test_merge_preserves_history_and_backfill_reports_rejected_days(
    warehouse, command, landing
):
    def run_merge(day) -> list:
        _, output = command("merge", "--landing", landing, "--day", day)
        return json.loads(output)["meses_reescritos"]

    assert run_merge(DAY_1) == ["2024-01", "2024-02"]
    assert run_merge(DAY_2) == ["2024-02"]
    assert (
        command("merge", "--landing", landing, "--day", DAY_3)[0] == cli.EXIT_REJECTED
    )
    sales_df = warehouse.read(SILVER_TABLE).select("produto", "preco", "regiao")
    assert sorted(sales_df.collect()) == [
        ("Cama", 100, "Sudeste"),
        ("Mesa", 7, "Sudeste"),
    ]

    command("backfill", "--days", DAY_2)
    assert warehouse.read(SILVER_HISTORY_TABLE).count() == 1
    assert json.loads(command("backfill")[1]) == {"dias_recusados": [str(DAY_3)]}
    assert warehouse.read(SILVER_HISTORY_TABLE).count() == 3
    assert json.loads(command("quarantine")[1]) == {
        "em_quarentena": {"malformed_date": 1}
    }


def test_upgrades_basic_warehouse(command, landing):
    command("refresh", "--landing", landing, "--day", DAY_1, "--profile", "basic")
    assert json.loads(command("gold")[1]) == {"tabelas_criadas": 4}
    assert json.loads(command("upgrade")[1]) == {"tabelas_criadas": 8}


def test_warehouse_retains_original_states_lookup(
    spark, warehouse, command, landing, tmp_path
):
    make_states_df(spark).write.parquet(str(tmp_path / "states"))
    command(
        "refresh", "--landing", landing, "--day", DAY_2, "--states", tmp_path / "states"
    )
    command("merge", "--landing", landing, "--day", DAY_1)
    assert sorted(read_states(spark, warehouse.root).collect()) == STATES
    repaired_df = warehouse.read(SILVER_TABLE).filter("coordenada_aproximada")
    assert repaired_df.select("lat", "lon").collect() == [STATES[-1][2:]]


def test_stream_processes_source_directory(spark, warehouse, command, tmp_path):
    sales_df = make_silver_df(spark, [{"estado": "Sp", "data_compra": DAY_3}])
    sales_df.write.parquet(str(tmp_path / "in"))
    assert command("stream", "weekly-sales", "--source", tmp_path / "in")[0] == 0
    assert warehouse.read(WEEKLY_SALES_TABLE).first().semana == DAY_3


def test_named_query_writes_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    args = cli.parse_args(
        ["query", "mart_top_products", "--data", small_dir, "--output", output_path]
    )
    assert cli.run(spark, args) == 0
    assert spark.read.parquet(output_path).count() == 20
