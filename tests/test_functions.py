"""Test column expressions against Python string methods, NumPy and exact decimal arithmetic."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit, log1p

from salesmart.functions.dates import month_label, parse_purchase_date, to_timestamp_ntz
from salesmart.functions.geo import ORIGIN, distance_km, in_bounding_box
from salesmart.functions.numbers import percent_change, parse_number, round_half_even
from salesmart.functions.sums import (
    exact_difference,
    exact_mean,
    exact_sum,
    sum_subtotals,
    subtotal,
    total,
)
from salesmart.functions.text import WHITE_SPACE, tidy
from salesmart.literals import literal_table
from salesmart.session import using_settings

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, function, values, data_type="STRING") -> list:
    df = literal_table(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_column_outputs(spark, function, cases: dict, data_type="STRING") -> None:
    for ansi in ("true", "false"):
        with using_settings(spark, {"spark.sql.ansi.enabled": ansi}):
            assert (
                dict(
                    zip(cases, apply_column_function(spark, function, cases, data_type))
                )
                == cases
            )


def test_tidy_capitalizes_after_any_uncased_character(spark):
    cases = {
        "cartao_credito": "Cartao_Credito",
        "micro-ondas": "Micro-Ondas",
        "tv 4k": "Tv 4K",
        "d'água": "D'Água",
        "SP": "Sp",
        "\xa0 dois  espaços\t\r\n": "Dois  Espaços",
        "pão": "PãO",
        "新品novo НОВИНКА": "新品Novo Новинка",
        "ßtraße ΟΔΟΣ": "Sstraße Οδος",
        " ": "",
        "": "",
        None: None,
    }
    assert_column_outputs(spark, tidy, cases)


def test_tidy_matches_python_on_random_and_very_long_text(spark):
    rng = random.Random(1)
    # Unicode 16 added an uppercase form of "ƛ" that Spark supports but older Python versions do not.
    latin = [chr(code) for code in range(0x250) if chr(code) != "ƛ"]
    alphabets = ["aB é1-_ ", latin, [*latin, *WHITE_SPACE * 5, *"дЖ新🎁́"]]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(9)))
        for _ in range(20_000)
    ]
    texts += ["palavra " * 50_000 + "fim", "a-" * 50_000]
    assert apply_column_function(spark, tidy, texts) == [
        text.strip().title() for text in texts
    ]


def test_parse_number_accepts_only_finite_decimal_notation(spark):
    valid = {"12.5": 12.5, "1e3": 1000, " -.5E+1\t": -5, "+7.": 7, "007": 7}
    invalid = [
        "1,5",
        "1d",
        "2f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "",
        "-",
        ".",
        "1e",
        "1 2",
        "٣",
        None,
    ]
    assert_column_outputs(spark, parse_number, valid | dict.fromkeys(invalid))


def test_parse_purchase_date_accepts_only_valid_day_month_year(spark):
    valid = {
        "01/02/2021": date(2021, 2, 1),
        "1/2/2021": date(2021, 2, 1),
        "29/02/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "31/12/9999": date(9999, 12, 31),
    }
    invalid = [
        "31/02/2021",
        "29/02/2023",
        "2021-02-01",
        "1/2/21",
        "1/13/2021",
        "1/2/0000",
        "",
        None,
    ]
    padded = [" 1/2/2021", "1/2/2021\n", "1/2/2021 10:00", "001/2/2021", "1/2/20210"]
    assert_column_outputs(
        spark, parse_purchase_date, valid | dict.fromkeys(invalid + padded)
    )


def test_month_label_is_nat_for_null_dates(spark):
    assert_column_outputs(
        spark, month_label, {date(2024, 2, 29): "2024-02", None: "NaT"}, "DATE"
    )


def test_to_timestamp_ntz_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2018, 11, 4, 0, 30, 0, 123456)
    with using_settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        (timestamp,) = spark.range(1).select(to_timestamp_ntz(dst_gap_time)).first()
    assert timestamp == dst_gap_time


def test_rounding_matches_numpy(spark):
    values = [thousandths / 1000 for thousandths in range(-5000, 15_000)]
    rounded = apply_column_function(
        spark, lambda value: round_half_even(value, 2), values, "DOUBLE"
    )
    assert rounded == np.round(values, 2).tolist()


def test_percent_change_from_zero_is_null(spark):
    assert_column_outputs(
        spark,
        lambda baseline: percent_change(lit(3), baseline),
        {2.0: 50, 0.0: None},
        "DOUBLE",
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.decimals(-(10**9), 10**9, places=4), min_size=20), st.integers(1, 7))
def test_sums_are_exact_regardless_of_partitioning(spark, amounts, num_partitions):
    df = literal_table(spark, zip(map(float, amounts)), "amount DOUBLE").repartition(
        num_partitions
    )
    expected = float(sum(amounts))
    assert df.agg(exact_sum("amount"), exact_mean("amount")).first() == (
        expected,
        expected / len(amounts),
    )


def test_sums_of_large_subtotals_stay_exact(spark):
    amounts_df = spark.range(200_000).selectExpr(
        "id", "(id * 7919 + 13) / 100D AS amount"
    )
    subtotals_df = amounts_df.groupBy(floor(log1p("id"))).agg(
        exact_sum("amount").alias("amount")
    )
    expected = float(Decimal(sum(i * 7919 + 13 for i in range(200_000))) / 100)
    assert subtotals_df.agg(exact_sum("amount")).first()[0] == expected


@pytest.mark.parametrize(
    "amount",
    ["1000000.00004", "999999.00004", "4e-10", "999999.123456789", "98765432109.87"],
)
def test_sums_and_rollups_match_decimal_arithmetic_across_magnitudes(spark, amount):
    df = spark.range(1001).select("id", lit(float(amount)).alias("amount"))
    subtotals_df = df.groupBy(col("id") % 7).agg(subtotal("amount").alias("amount"))
    expected = float(1001 * Decimal(amount))
    assert df.agg(total("amount")).first()[0] == expected
    assert subtotals_df.agg(sum_subtotals("amount")).first()[0] == expected


def test_sums_handle_nulls_cancellation_and_extreme_values(spark):
    def aggregate(*amounts):
        df = literal_table(spark, zip(amounts), "amount DOUBLE")
        return df.agg(
            exact_sum("amount"), total("amount"), exact_mean("amount")
        ).first()

    assert aggregate(None) == (None, 0, None)
    assert aggregate(0.1, 0.2, -0.3) == (0, 0, 0)
    assert aggregate(1e300, 0.5) == (1e300, 1e300, 5e299)


def test_exact_difference_avoids_floating_point_error(spark):
    assert spark.range(1).select(exact_difference("30.3D", "10.1D")).first()[0] == 20.2


def test_bounding_box_includes_boundary_and_excludes_null_coordinates(spark):
    points = [
        (-33, -74),
        (5, -32),
        (5.01, -40),
        (-10, -74.01),
        (None, -40),
        (-10, None),
    ]
    df = literal_table(spark, points, "lat DOUBLE, lon DOUBLE")
    assert [row[0] for row in df.select(in_bounding_box()).collect()] == [
        True,
        True,
    ] + [False] * 4


def test_distance_km_from_origin(spark):
    antipode = (23.55, 133.36)
    wrapped_origin = (203.55, 133.36)
    points = [
        ORIGIN,
        (-22.55, -46.64),
        antipode,
        wrapped_origin,
        (None, -40),
        (-10, None),
    ]
    df = literal_table(spark, points, "lat DOUBLE, lon DOUBLE")
    distances = [row[0] for row in df.select(distance_km(ORIGIN)).collect()]
    assert distances == pytest.approx(
        [0, 111.1949, math.pi * 6371, 0, None, None], abs=1e-3
    )
