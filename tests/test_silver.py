"""Tests for cleaning, deduplication, geographic enrichment and silver-layer jobs."""

from datetime import date

import pytest
from salesmart.operators import documents as open_schema
from salesmart.operators.cleaning import clean_sales, deduplicate_daily_sales
from salesmart.operators.documents import (
    TooManyKeysError,
    get_extra_fields,
    unpivot_extra_columns,
)
from salesmart.operators.geography import add_geography
from salesmart.plans import silver
from salesmart.plans.quarantine import (
    ACCEPTED_TABLE,
    QUARANTINE_TABLE,
    quarantine_bronze,
)
from salesmart.plans.silver import (
    SILVER_TABLE,
    SILVER_HISTORY_TABLE,
    MalformedDates,
    build_silver,
)
from salesmart.sources.states import create_default_states
from tests.compare import assert_same_rows
from tests.tables import (
    DAY_1,
    DAY_2,
    DAY_3,
    NEXT_RUN_TIME,
    RUN_TIME,
    make_bronze_df,
    make_record,
    make_silver_df,
    make_states_df,
)


def get_table_files(warehouse, table, condition: str) -> set[str]:
    paths = warehouse.read(table).filter(condition).select("_metadata.file_path")
    return {path for (path,) in paths.collect()}


def test_non_string_json_values_become_null_in_text_columns(spark):
    non_strings = [4017, -1.5, True, False, None, ["a"], {"a": 1}]
    json_like_strings = ["4017", "-1.5", "true", "null", '["a"]', '{"a":1}', '"a"']
    bronze = make_bronze_df(
        spark,
        {
            DAY_1: [
                make_record(produto=value) for value in non_strings + json_like_strings
            ]
        },
    )
    names = [row.produto for row in clean_sales(bronze).orderBy("bronze_id").collect()]
    assert names == [None] * len(non_strings) + [
        text.title() for text in json_like_strings
    ]


def test_duplicate_json_keys_use_last_value(spark):
    documents = [
        '{"Produto": 1, "Produto": "2", "x": {"y": 1, "y": 2}}',
        '{"Produto": "1", "Produto": 2}',
    ]
    cleaned = clean_sales(make_bronze_df(spark, {DAY_1: documents})).orderBy(
        "bronze_id"
    )
    assert [row.produto for row in cleaned.collect()] == ["2", None]


def test_deduplication_keeps_first_record_per_day_including_nulls(spark):
    first = make_record(produto="mesa", data_compra=None, preco=None)
    duplicates = [
        make_record(produto=" MESA", data_compra="", preco=price)
        for price in range(500)
    ]
    sales = deduplicate_daily_sales(
        make_bronze_df(spark, {DAY_1: [first, *duplicates], DAY_2: duplicates[:1]})
    )
    assert_same_rows(
        sales.select("bronze_id", "preco").collect(), [(1, None), (502, 0.0)]
    )


def test_invalid_coordinates_fall_back_to_state_centre_only_for_known_states(spark):
    sales = [
        {"estado": "Sp", "lat": None, "lon": -40},
        {"estado": "Am", "lat": -10, "lon": -50},
        {"estado": "Xx", "lat": 40.71, "lon": -50},
        {"estado": None, "lat": None, "lon": -50},
    ]
    enriched_df = add_geography(
        make_silver_df(spark, sales), create_default_states(spark)
    )
    rows = enriched_df.orderBy("bronze_id").collect()
    assert [
        (row.lat, row.lon, row.coordenada_aproximada, row.regiao) for row in rows
    ] == [
        (-23.55, -46.64, True, "Sudeste"),
        (-10, -50, False, "Norte"),
        (40.71, -50, False, "Outros"),
        (None, -50, False, "Outros"),
    ]
    assert (rows[0].distancia_sp_km, rows[3].distancia_sp_km) == (0, None)


def test_empty_or_malformed_batch_leaves_silver_unchanged(spark, warehouse):
    batches = {
        DAY_1: [make_record()],
        DAY_2: [make_record(produto="nova"), make_record(data_compra="31/02/2024")],
    }
    bronze = make_bronze_df(spark, batches)
    assert build_silver(warehouse, bronze, DAY_1, RUN_TIME) == 1
    assert build_silver(warehouse, bronze, DAY_3, NEXT_RUN_TIME) == 0
    with pytest.raises(MalformedDates, match="bronze row 3"):
        build_silver(warehouse, bronze, DAY_2, NEXT_RUN_TIME)
    stored = warehouse.read(SILVER_TABLE).select("produto", "processed_at")
    assert stored.collect() == [("Mesa", RUN_TIME)]


def test_build_silver_overwrites_data_and_schema(spark, warehouse):
    bronze = make_bronze_df(
        spark, {DAY_1: [make_record(data_compra="1/1/2020")], DAY_2: [make_record()]}
    )
    build_silver(warehouse, bronze, DAY_1, RUN_TIME, states=make_states_df(spark))
    assert "regiao" in warehouse.read(SILVER_TABLE).columns
    assert build_silver(warehouse, bronze, DAY_2, NEXT_RUN_TIME) == 1
    assert "regiao" not in warehouse.read(SILVER_TABLE).columns


def test_undeclared_keys_become_typed_columns(spark, warehouse):
    documents = [
        make_record(produto="a", n={"b": "x"}, Cupom=1, PRECO="clash", nada=None),
        make_record(produto="b", c=[1], cupom=True, Cupom=2.5),
    ]
    build_silver(
        warehouse,
        make_bronze_df(spark, {DAY_1: documents}),
        DAY_1,
        RUN_TIME,
        keep_extras=True,
    )
    wide_df = warehouse.read(SILVER_TABLE).orderBy("bronze_id")
    expected_types = {
        "Cupom": "double",
        "cupom_2": "boolean",
        "PRECO_2": "string",
        "n.b": "string",
        "c": "variant",
        "nada": "variant",
    }
    assert expected_types.items() <= dict(wide_df.dtypes).items()
    assert wide_df.select("`n.b`", "Cupom", "preco").collect() == [
        ("x", 1, 100),
        (None, 2.5, 100),
    ]


def test_many_sparse_keys_all_become_columns(spark, warehouse):
    documents = [make_record(produto=f"p{i}", **{f"k{i}": i}) for i in range(1005)]
    bronze = make_bronze_df(spark, {DAY_1: documents})
    build_silver(warehouse, bronze, DAY_1, RUN_TIME, keep_extras=True)
    wide_df = warehouse.read(SILVER_TABLE)
    assert len(get_extra_fields(wide_df.schema)) == 1005
    assert wide_df.select("k1004").dropna().collect() == [(1004,)]


def test_exceeding_extra_column_limit_fails_before_write(spark, warehouse, monkeypatch):
    monkeypatch.setattr(open_schema, "MAX_EXTRA_COLUMNS", 2)
    bronze = make_bronze_df(spark, {DAY_1: [make_record(a=1, b=2, c=3)]})
    with pytest.raises(TooManyKeysError):
        build_silver(warehouse, bronze, DAY_1, RUN_TIME, keep_extras=True)
    assert not warehouse.exists(SILVER_TABLE)


def collect_extra_values(warehouse, table) -> list:
    values = unpivot_extra_columns(warehouse.read(table))
    return sorted(
        (row.bronze_id, row.coluna, row.texto or row.numero) for row in values.collect()
    )


def test_geo_upgrade_preserves_other_columns_and_is_idempotent(spark, warehouse):
    sales = make_silver_df(
        spark, [{"produto": "A", "estado": "Sp"}, {"data_compra": DAY_1, "preco": 1}]
    )
    silver.import_silver(warehouse, sales)
    expected = add_geography(sales, make_states_df(spark))
    for _ in range(2):
        silver.upgrade_silver_to_geo(warehouse, make_states_df(spark))
        assert_same_rows(
            warehouse.read(SILVER_TABLE).select(expected.columns).collect(),
            expected.collect(),
        )


def test_backfill_overwrites_only_processed_partitions(spark, warehouse):
    def backfill(batches: dict, run_time):
        bronze = make_bronze_df(spark, batches)
        return silver.backfill_silver(
            warehouse, bronze, make_states_df(spark), run_time
        )

    two_sales = [make_record(), make_record(produto="cama")]
    batches = {
        DAY_1: [make_record()],
        DAY_2: two_sales,
        DAY_3: [make_record(data_compra=5)],
    }
    assert backfill(batches, RUN_TIME) == [DAY_3]
    assert backfill({DAY_2: [make_record()]}, NEXT_RUN_TIME) == []
    rows = (
        warehouse.read(SILVER_HISTORY_TABLE)
        .select("data_particao", "processed_at")
        .collect()
    )
    assert sorted(rows) == [(DAY_1, RUN_TIME), (DAY_2, NEXT_RUN_TIME)]
    assert backfill({DAY_1: batches[DAY_3]}, NEXT_RUN_TIME) == [DAY_1]
    assert [
        row.data_particao for row in warehouse.read(SILVER_HISTORY_TABLE).collect()
    ] == [DAY_2]


def test_backfill_evolves_history_schema_without_rewriting_files(spark, warehouse):
    bronze = make_bronze_df(
        spark, {DAY_1: [make_record(a=1)], DAY_2: [make_record(a="um", b=[0, 0])]}
    )
    states, files = make_states_df(spark), []
    for day in (DAY_1, DAY_2):
        batch = silver.filter_by_load_day(bronze, day)
        silver.backfill_silver(
            warehouse, batch, states, RUN_TIME, keep_extras=day == DAY_1
        )
        files.append(set(warehouse.read(SILVER_HISTORY_TABLE).inputFiles()))
    assert collect_extra_values(warehouse, SILVER_HISTORY_TABLE) == [
        (1, "a", 1),
        (2, "a", "um"),
        (2, "b", 2),
    ]
    assert files[0] < files[1]


def test_quarantine_preserves_raw_documents_of_rejected_rows(
    spark, warehouse, as_if_large
):
    documents = ["[]", "{}", '{"Data da Compra": "ontem"}', *['{"Frete": 1}'] * 40]
    quarantine_bronze(warehouse, make_bronze_df(spark, {DAY_1: documents}), RUN_TIME)
    assert [row.bronze_id for row in warehouse.read(ACCEPTED_TABLE).collect()] == [2]
    rejected = (
        warehouse.read(QUARANTINE_TABLE)
        .orderBy("id")
        .select("data", "destino", "id_mantido")
    )
    assert rejected.collect() == [
        (documents[0], "not_object", None),
        (documents[2], "malformed_date", None),
        *[(documents[3], "duplicate", 2)] * 40,
    ]


def test_quarantine_rerun_removes_stale_rows_for_reprocessed_day(spark, warehouse):
    quarantine_bronze(
        warehouse, make_bronze_df(spark, {DAY_1: ["0"], DAY_2: ["0"]}), RUN_TIME
    )
    quarantine_bronze(
        warehouse, make_bronze_df(spark, {DAY_2: [make_record()]}), NEXT_RUN_TIME
    )
    assert [
        row.data_particao for row in warehouse.read(QUARANTINE_TABLE).collect()
    ] == [DAY_1]
    assert [row.data_particao for row in warehouse.read(ACCEPTED_TABLE).collect()] == [
        DAY_2
    ]
