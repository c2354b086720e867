"""Builders for small test input tables. All sales, names and malformed text are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart import schemas
from salesmart.literals import literal_table

DAY_1 = date(2024, 3, 1)
DAY_2 = date(2024, 3, 2)
DAY_3 = date(2024, 3, 4)
RUN_TIME = datetime(2024, 3, 5, 1, 30)
NEXT_RUN_TIME = RUN_TIME + timedelta(days=1)

STATES = [
    ("AM", "Norte", -4.0, -64.0),
    ("BA", "Nordeste", -12.5, -41.0),
    ("RJ", "Sudeste", -22.0, -43.0),
    ("RS", "Sul", -30.0, -53.0),
    ("SP", "Sudeste", -22.0, -48.0),
]

_DEFAULT_RECORD = {
    "produto": "mesa",
    "categoria": "moveis",
    "vendedor": "ana",
    "estado": "SP",
    "tipo_pagamento": "pix",
    "data_compra": "10/02/2024",
    "preco": 100,
    "frete": 10,
    "avaliacao": 4,
    "parcelas": 1,
    "lat": -23.0,
    "lon": -47.0,
}


def make_record(**fields: object) -> dict:
    """Build a sale record in the feed format. Unknown field names become undeclared keys."""
    return {
        schemas.FEED_KEYS.get(name, name): v
        for name, v in (_DEFAULT_RECORD | fields).items()
    }


def table(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    """Build a DataFrame from rows keyed by column name; missing columns are null."""
    columns = StructType.fromDDL(schema).names
    return literal_table(
        spark, ([row.get(name) for name in columns] for row in rows), schema
    )


def make_states_df(spark: SparkSession) -> DataFrame:
    return literal_table(spark, STATES, schemas.STATES_SCHEMA)


def make_silver_df(spark: SparkSession, sales: Iterable[Mapping]) -> DataFrame:
    """Build a silver DataFrame of cleaned sales, with ``bronze_id`` starting at 1."""
    rows = (
        {"bronze_id": i, "processed_at": RUN_TIME, **sale}
        for i, sale in enumerate(sales, 1)
    )
    return table(spark, rows, schemas.SILVER_SCHEMA)


def make_bronze_df(
    spark: SparkSession, documents_by_day: Mapping[date, Iterable[object]]
) -> DataFrame:
    """Build bronze rows from documents per load date, with IDs from 1. Strings are used as raw JSON."""
    documents = [
        (day, document)
        for day, documents in documents_by_day.items()
        for document in documents
    ]
    rows = (
        (
            i,
            document if isinstance(document, str) else json.dumps(document),
            RUN_TIME,
            day,
        )
        for i, (day, document) in enumerate(documents, 1)
    )
    return literal_table(spark, rows, schemas.RAW_RECORDS_SCHEMA)


def make_payload(
    payload_id: int,
    body: object,
    day: date = DAY_1,
    hour: int = 0,
    status: int | None = 200,
) -> dict:
    """Build a payload for the snapshot fetched at ``hour``. A list body is serialized to JSON."""
    fetched_at = datetime(day.year, day.month, day.day, hour)
    return {
        "payload_id": payload_id,
        "data_particao": day,
        "fetched_at": fetched_at,
        "landed_at": fetched_at + timedelta(minutes=payload_id % 9),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def make_payloads_df(spark: SparkSession, files: Iterable[Mapping]) -> DataFrame:
    return table(spark, files, schemas.PAYLOADS_SCHEMA)


def write_data_dir(
    spark: SparkSession,
    data_dir: Path,
    *,
    files: Iterable[Mapping] = (),
    bronze: Mapping[date, Iterable[object]] | None = None,
    silver: Iterable[Mapping] = (),
) -> str:
    """Write the four input tables to ``data_dir`` and return its path. Omitted inputs are empty."""
    tables = {
        "api_payloads": make_payloads_df(spark, files),
        "raw_produtos": make_bronze_df(spark, bronze or {}),
        "produtos_clean": make_silver_df(spark, silver),
        "estados": make_states_df(spark),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


_EDGE_CASE_VALUES = {
    "produto": ["Mesa"] * 8
    + ["", "Tv 4K", 'Tela 27"', "D'Água", "Café", "Café", "🎁", "Ａ"]
    + ["A  B", "X" + "x" * 600, *(f"Item {number}" for number in range(20))],
    "categoria": ["Moveis", "Moveis", "", "Áudio", "Nat", "Cama, Mesa"],
    "vendedor": ["Ana", "Ana", "", "Bia", "Zé", "Caio"],
    "estado": [
        "Sp",
        "Sp",
        "Rj",
        "Am",
        "Ba",
        "Xx",
        "",
        "S.P.",
        *(f"E{number}" for number in range(6)),
    ],
    "tipo_pagamento": ["Pix", "Cartao_Credito", ""],
    "data_compra": [
        date(2023, 1, 31),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 29),
    ]
    + [date(2024, 1, 30), date(2024, 2, 29)],
    "preco": [
        10.0,
        10.0,
        10.0,
        0.0,
        -10.0,
        0.1,
        0.2,
        2.5,
        40.0,
        40.01,
        1.005,
        123456789.12,
    ],
    "frete": [0.0, 0.125, 7.5, 19.99],
    "avaliacao": [1.0, 2.0, 3.0, 4.0, 5.0, 0.0, 4.5, 10.0],
    "parcelas": [1.0, 1.0, 0.0, 2.5, 99.0],
    "lat": [-22.0, -22.0, -23.55, -33.0, 5.0, 5.01, 0.0, -0.01, -47.0, 999.0],
    "lon": [-45.5, -45.5, -46.64, -74.0, -32.0, -60.0625, 0.0, -23.0],
}

_EDGE_CASE_OVERRIDES = [
    {"produto": 4017},
    {"produto": "4017"},
    {"vendedor": {"nome": "ana"}},
    {"categoria": True, "estado": ["SP"]},
    {"preco": "1,5", "frete": "3d", "avaliacao": "NaN", "parcelas": ""},
    {"preco": " 1e1 ", "frete": ".5", "lat": "-22.", "parcelas": True},
    {"preco": {"valor": 1}, "frete": "1e999", "lon": "0x1p3"},
    {"data_compra": ""},
    {"Cupom": None, "cupom": "a", "bronze_id": 7, "": "no name", "a`b c": 1.5},
    {"Cupom": "DESC", "Etiquetas": [1, {"a": 2}], "Vazio": {}},
    {"Entrega": {"rapida": False, "a": {"b": {"c": {"d": [], "e": None}}}}},
    {"Entrega": "{retirada}", "Etiquetas": "nenhuma"},
]

_NON_OBJECT_JSON = [
    "null",
    "0",
    "[]",
    '[{"Produto": "mesa"}]',
    '"{\\"Produto\\": \\"mesa\\"}"',
    "true",
]
_DUPLICATE_KEYS_JSON = (
    '{"Produto": "a", "Produto": "b", "Pre\\u00e7o": 1, "x": {"y": 1, "y": "2"}}'
)


def _generate_edge_case_sale(rng: random.Random) -> dict:
    return {
        name: rng.choice([*values, None]) for name, values in _EDGE_CASE_VALUES.items()
    }


def _to_feed_json(sale: Mapping, rng: random.Random) -> str:
    fields = dict(sale)
    if day := sale["data_compra"]:
        fields["data_compra"] = rng.choice(
            [f"{day:%d/%m/%Y}", f"{day.day}/{day.month}/{day.year}"]
        )
    for name in schemas.TEXT_FIELDS:
        if text := sale[name]:
            fields[name] = rng.choice(
                [text.lower(), text.upper(), f"\xa0 {text}\t\r\n"]
            )
    document = make_record(**fields | rng.choice([*_EDGE_CASE_OVERRIDES, *[{}] * 20]))
    sparse_document = {
        key: value
        for key, value in document.items()
        if value is not None or rng.random() < 0.5
    }
    return json.dumps(
        sparse_document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def write_edge_case_data_dir(spark: SparkSession, data_dir: Path, seed: int = 1) -> str:
    """Write tables with many nulls, ties, boundary values, duplicate keys, unusual JSON and bad payloads."""
    rng = random.Random(seed)
    sales = [_generate_edge_case_sale(rng) for _ in range(400)]
    silver = {
        tuple(sale[name] for name in schemas.SALE_KEY): sale for sale in sales[:300]
    }

    def make_snapshot() -> list[str]:
        sampled = [sale for sale in sales[200:] if rng.random() < 0.8]
        return [
            *(_to_feed_json(sale, rng) for sale in sampled),
            *_NON_OBJECT_JSON,
            _DUPLICATE_KEYS_JSON,
        ]

    def to_json_array(documents: list[str]) -> str:
        return f" [{','.join(documents)}]\n"

    malformed = [
        json.dumps(make_record(data_compra=v))
        for v in ("31/02/2024", " ", 5, "1/2/24", [])
    ]
    bronze = {
        date(2024, 2, 27): make_snapshot(),
        date(2024, 2, 28): malformed,
        DAY_1: make_snapshot() + malformed,
        DAY_2: make_snapshot(),
        DAY_3: make_snapshot(),
    }
    latest_snapshot = make_snapshot()
    invalid_bodies = [
        None,
        "",
        " ",
        "<html>",
        '[{"a": 1}',
        "[1] x",
        "[1],[2]",
        "{}",
        "null",
        "7",
        "[ ]",
    ]
    payloads = [
        make_payload(1, to_json_array(make_snapshot()), DAY_1),
        make_payload(2, to_json_array(make_snapshot() + malformed), DAY_2),
        make_payload(3, to_json_array(make_snapshot()), DAY_3),
        make_payload(5, to_json_array(latest_snapshot[:50]), DAY_3, hour=2),
        *[
            make_payload(
                4, to_json_array(latest_snapshot[50:]), DAY_3, hour=2, status=304
            )
        ]
        * 3,
        make_payload(6, to_json_array(make_snapshot()), DAY_3, hour=23),
        make_payload(7, to_json_array(make_snapshot()), DAY_3, hour=23, status=500),
        make_payload(
            8, to_json_array(make_snapshot()), date(2024, 3, 10), hour=2, status=None
        ),
        *(
            make_payload(9 + i, body, date(2024, 3, 10), hour=i)
            for i, body in enumerate(invalid_bodies)
        ),
    ]
    rng.shuffle(payloads)
    return write_data_dir(
        spark, data_dir, files=payloads, bronze=bronze, silver=silver.values()
    )
