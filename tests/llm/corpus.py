"""Helpers for building small test corpora. All words and malformed texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesmart.literals import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34",
    "🎁 \x00 é\xa0É\u2028İ",
    "a" * 70_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(generate_words(rng, num_words, alphabet))


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) rows.

    ``clashing`` holds space-separated names of dummy columns to add, for testing name collisions.
    """
    df = literal_table(spark, rows, "doc_id LONG, text STRING").repartition(3)
    return df.withColumns({name: lit("in the way") for name in clashing.split()})


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def uses_python_udf(rows: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", rows._jdf.queryExecution().sparkPlan().toString()
        )
    )
