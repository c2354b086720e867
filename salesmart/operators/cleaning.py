"""Parse raw JSON records into typed, cleaned and deduplicated sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    from_json,
    isnotnull,
    lit,
    min_by,
    octet_length,
    replace,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from salesmart.functions.barriers import pushdown_barrier
from salesmart.functions.dates import parse_purchase_date
from salesmart.functions.numbers import parse_number
from salesmart.functions.text import tidy
from salesmart.functions.variants import STRICT_JSON
from salesmart.operators.partitions import repartition_if_small
from salesmart.schemas import (
    FEED_KEYS,
    NUMERIC_FIELDS,
    SALE_FIELDS,
    SALE_KEY,
    TEXT_FIELDS,
)
from salesmart.scratch import materialize
from salesmart.session import allow_repeated_json_keys

# The load date goes last because Spark sorts fastest when the leading key has high cardinality.
DAILY_SALE_KEY = (*SALE_KEY, "data_particao")


def parse_documents(
    records: DataFrame, fields: Sequence[str] = SALE_FIELDS
) -> DataFrame:
    """Add ``is_object`` and the given sale fields, parsed as strings from the JSON in ``data``.

    Non-string values are serialized to text. A field is null if its value is null, its key is
    missing or the document is not a JSON object.
    """
    allow_repeated_json_keys(records.sparkSession)
    schema_fields = [f"`{FEED_KEYS[field]}` STRING" for field in fields]
    document = from_json(
        "data",
        ", ".join([*schema_fields, "_unreadable STRING"]),
        {**STRICT_JSON, "columnNameOfCorruptRecord": "_unreadable"},
    )
    return records.withColumn("_document", pushdown_barrier(document)).selectExpr(
        *records.columns,
        "_document IS NOT NULL AND _document._unreadable IS NULL AS is_object",
        *(f"_document.`{FEED_KEYS[field]}` AS {field}" for field in fields),
    )


def string_field_or_null(field: str) -> Column:
    """Return a field from ``parse_documents`` if it was a JSON string, otherwise null.

    Variant parsing costs twice as much, so it runs only for the rare values that could be a
    serialized boolean, array, object or number.
    """
    text = col(field)
    is_ambiguous = expr(
        f"""{field} IN ('true', 'false') OR {field} LIKE ANY ('[%', '{{%')
        OR ({field} < 'A' AND {field} RLIKE '^([-+.0-9eE]+|"-?Infinity")$')"""
    )
    variant = try_variant_get(
        try_parse_json("data"), f'$["{FEED_KEYS[field]}"]', "variant"
    )
    validated_text = when(schema_of_variant(variant) == "STRING", text)
    return when(is_ambiguous, validated_text).otherwise(text)


def extract_raw_fields(
    records: DataFrame, fields: Sequence[str] = SALE_FIELDS
) -> DataFrame:
    """Add sale fields as raw strings. Text fields with non-string JSON values become null."""
    return parse_documents(records, fields).withColumns(
        {field: string_field_or_null(field) for field in fields if field in TEXT_FIELDS}
    )


def clean_sales(bronze: DataFrame, fields: Sequence[str] = SALE_FIELDS) -> DataFrame:
    """Return one row per bronze row with cleaned ``fields``, which must include the purchase date.

    ``id`` is renamed to ``bronze_id``. ``malformed_date`` flags dates that are present but
    invalid; the caller decides how to handle the row or its load date.
    """
    text_fields = [field for field in fields if field in TEXT_FIELDS]
    numeric_fields = [field for field in fields if field in NUMERIC_FIELDS]
    purchase_date = pushdown_barrier(parse_purchase_date(col("data_compra")))
    parsed = extract_raw_fields(repartition_if_small(bronze), fields).withColumn(
        "_day", purchase_date
    )
    cleaned = parsed.withColumns(
        {
            "malformed_date": expr(
                "_day IS NULL AND coalesce(data_compra != '', false)"
            ),
            "data_compra": col("_day"),
            **{field: parse_number(col(field)) for field in numeric_fields},
            # One expression per text field would generate a method too long for the JIT compiler.
            "_texts": transform(array(*text_fields), tidy),
        }
    )
    return cleaned.selectExpr(
        "data_particao",
        "id AS bronze_id",
        *(
            f"_texts[{text_fields.index(f)}] AS {f}" if f in text_fields else f
            for f in fields
        ),
        "malformed_date",
        "is_object",
        "data",
    )


def may_have_undeclared_keys() -> Column:
    """Flag ``clean_sales`` rows whose JSON may have undeclared keys, with no false negatives.

    Every key contributes one colon, and every non-null field accounts for one declared key.
    """
    colon_count = octet_length("data") - octet_length(replace("data", lit(":")))
    return colon_count > sum(isnotnull(field).cast("int") for field in SALE_FIELDS)


def to_bronze_records(cleaned: DataFrame) -> DataFrame:
    """Convert ``clean_sales`` rows with non-null ``data`` back to bronze records."""
    return cleaned.filter("data IS NOT NULL").selectExpr(
        "bronze_id AS id", "data", "data_particao"
    )


def get_valid_sales(
    bronze: DataFrame, fields: Sequence[str] = SALE_FIELDS
) -> DataFrame:
    """Return load date, ``bronze_id`` and cleaned ``fields`` for rows without a malformed date."""
    cleaned = clean_sales(bronze, fields)
    return cleaned.filter("NOT malformed_date").select(
        "data_particao", "bronze_id", *fields
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``order_by``. Null keys are equal.

    ``dropDuplicates`` would keep an arbitrary row. Partial aggregation reduces each key to one
    row per task before the shuffle, however many duplicates it has.
    """
    value_cols = [column for column in df.columns if column not in keys]
    # Spark uses a sort-based aggregate here, and a leading hash avoids most string comparisons.
    grouped = df.groupBy(xxhash64(*keys), *keys)
    deduplicated = grouped.agg(min_by(struct(*value_cols), order_by).alias("_first"))
    return deduplicated.select(*keys, "_first.*").select(*df.columns)


def deduplicate_daily_sales(
    bronze: DataFrame, fields: Sequence[str] = SALE_FIELDS
) -> DataFrame:
    """Return the earliest-loaded valid row for each sale key and load date."""
    return keep_first(get_valid_sales(bronze, fields), DAILY_SALE_KEY, "bronze_id")


def daily_sales_and_documents(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``deduplicate_daily_sales`` result and the records that may have undeclared keys.

    ``bronze`` is parsed once into a scratch table, so reusing either result does not reparse it.
    """
    cleaned = clean_sales(bronze).withColumn(
        "data", when(may_have_undeclared_keys(), col("data"))
    )
    materialized = materialize(cleaned, "cleaned")
    valid_sales = materialized.filter("NOT malformed_date").select(
        "data_particao", "bronze_id", *SALE_FIELDS
    )
    return keep_first(valid_sales, DAILY_SALE_KEY, "bronze_id"), to_bronze_records(
        materialized
    )


def check_purchase_dates(bronze: DataFrame) -> DataFrame:
    """Count valid, missing and malformed dates per load date; ``aprovado`` if none is malformed."""
    is_malformed = col("malformed_date")
    return (
        clean_sales(bronze, ["data_compra"])
        .groupBy("data_particao")
        .agg(
            count("data_compra").alias("validas"),
            count_if(col("data_compra").isNull() & ~is_malformed).alias("ausentes"),
            count_if(is_malformed).alias("malformadas"),
            F.min(when(is_malformed, col("bronze_id"))).alias("primeiro_id_malformado"),
            F.min("data_compra").alias("periodo_inicio"),
            F.max("data_compra").alias("periodo_fim"),
        )
        .withColumn("aprovado", col("malformadas") == 0)
    )
