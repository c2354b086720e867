"""Parse and flatten JSON documents with dynamic keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    first,
    ifnull,
    inline,
    lit,
    locate,
    schema_of_variant,
    struct,
    to_json,
    try_element_at,
    try_parse_json,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from salesmart import schemas
from salesmart.functions.names import column_named
from salesmart.functions.variants import json_type, members
from salesmart.operators.partitions import repartition_if_small
from salesmart.scratch import materialize
from salesmart.session import allow_repeated_json_keys

# Roughly the widest table Spark can plan. Only feeds that use IDs as keys approach this limit.
MAX_EXTRA_COLUMNS = 10_000

_PATH_METADATA = "json_path"
_COLUMN_TYPES = {("string",): "string", ("number",): "double", ("boolean",): "boolean"}

# Permanent or temporary columns that downstream jobs may add to a silver table.
_RESERVED_NAMES = (
    *(
        "data_particao",
        "processed_at",
        "ano_mes",
        "malformed_date",
        "acao",
        "uf",
        "centre",
    ),
    *("coordenada_aproximada", "regiao", "distancia_sp_km"),
)


class TooManyKeysError(ValueError):
    """Raised when the number of undeclared JSON keys exceeds ``MAX_EXTRA_COLUMNS``."""


def _entries(
    objects: DataFrame, passthrough_cols: Sequence[str], skipped: Sequence[str]
) -> DataFrame:
    entry = explode(members(try_parse_json("data"))).alias("chave", "valor")
    return (
        objects.select(*passthrough_cols, "caminho", entry)
        .filter(col("caminho").isNotNull() | ~col("chave").isin(list(skipped)))
        .select(
            *passthrough_cols,
            concat_ws(".", "caminho", "chave").alias("caminho"),
            json_type("valor").alias("tipo"),
            "valor",
        )
    )


def flatten_documents(
    records: DataFrame, passthrough_cols: Sequence[str], skipped: Sequence[str] = ()
) -> DataFrame:
    """Flatten the JSON in ``data`` into one row per key, at any depth.

    Each row has a dotted path (``caminho``), a JSON type (``tipo``) and a value (``valor``).
    Arrays are not exploded. Top-level keys in ``skipped`` are excluded along with their nested
    keys. Nested objects are expanded one level at a time. Only text with a second opening brace
    can contain a nested object, so flat documents are parsed just once.
    """
    allow_repeated_json_keys(records.sparkSession)
    levels = [
        repartition_if_small(
            records.selectExpr(
                *passthrough_cols, "CAST(NULL AS STRING) AS caminho", "data"
            )
        )
    ]
    while not (parents := levels[-1].filter(locate("{", "data", 2) > 0)).isEmpty():
        nested = _entries(parents, passthrough_cols, skipped).filter("tipo = 'object'")
        nested_json = nested.selectExpr(
            *passthrough_cols, "caminho", "to_json(valor) AS data"
        )
        levels.append(materialize(nested_json, "nested-objects"))
    return _entries(reduce(DataFrame.union, levels), passthrough_cols, skipped)


def _generate_unique_column_names(
    paths: Iterable[str], existing_names: Iterable[str]
) -> list[str]:
    """Return a column name per key path, adding a numeric suffix on collision.

    Names are compared case-insensitively, as in Spark.
    """
    used_names = {
        name.upper().lower() for name in (*existing_names, *_RESERVED_NAMES, "")
    }
    names = []
    # Spark would apply variable substitution to ${...} in a table definition.
    for path in (path.replace("${", "$_{") for path in paths):
        name, suffix = path, 1
        while name.upper().lower() in used_names:
            suffix += 1
            name = f"{path}_{suffix}"
        used_names.add(name.upper().lower())
        names.append(name)
    return names


def get_extra_fields(schema: StructType) -> dict[str, StructField]:
    """Return the fields created by ``add_extra_columns``, keyed by their original JSON path."""
    extra_fields = (field for field in schema if _PATH_METADATA in field.metadata)
    return {field.metadata[_PATH_METADATA]: field for field in extra_fields}


def _plan_columns(
    key_stats: Sequence[Row],
    existing_names: Sequence[str],
    target_schema: StructType | None,
) -> dict[str, tuple[str, str]]:
    """Map each key path to its column name and SQL type."""
    existing_fields = get_extra_fields(target_schema or StructType())
    column_specs = {
        path: (field.name, field.dataType.simpleString())
        for path, field in existing_fields.items()
    }
    new_paths = [key.caminho for key in key_stats if key.caminho not in existing_fields]
    new_names = iter(
        _generate_unique_column_names(
            new_paths,
            [*existing_names, *(target_schema.names if target_schema else ())],
        )
    )
    for key in key_stats:
        inferred_type = _COLUMN_TYPES.get(tuple(key.types), "variant")
        if key.caminho not in existing_fields:
            column_specs[key.caminho] = (
                next(new_names),
                inferred_type if target_schema is None else "variant",
            )
        elif key.types and inferred_type != column_specs[key.caminho][1]:
            column_specs[key.caminho] = (existing_fields[key.caminho].name, "variant")
    return column_specs


def add_extra_columns(
    sales: DataFrame, bronze: DataFrame, target_schema: StructType | None = None
) -> DataFrame:
    """Add a column to ``sales`` for every undeclared JSON key in ``bronze``, however sparse.

    If ``sales`` has no ``data_particao``, both inputs must cover a single load date. A key whose
    values are all strings, all numbers or all booleans gets that type; other keys become variants.

    ``target_schema`` is the schema of an incrementally loaded table. All its extra columns are
    included under the same names, and keep their types if the values are compatible. New keys are
    added as variants so that their type can change in later loads.

    Raises ``TooManyKeysError`` if the number of extra columns exceeds ``MAX_EXTRA_COLUMNS``.
    """
    join_keys = (
        ["bronze_id", "data_particao"]
        if "data_particao" in sales.columns
        else ["bronze_id"]
    )
    records = bronze.withColumnRenamed("id", "bronze_id")
    flattened = flatten_documents(
        records, join_keys, skipped=list(schemas.FEED_KEYS.values())
    )
    leaf_values = materialize(flattened.filter("tipo != 'object'"), "extra-values")
    key_stats = (
        leaf_values.groupBy("caminho")
        .agg(
            count("*").alias("uses"), expr("collect_set(nullif(tipo, 'null')) AS types")
        )
        .orderBy(desc("uses"), "caminho")
        .take(MAX_EXTRA_COLUMNS + 1)
    )
    column_specs = _plan_columns(key_stats, sales.columns, target_schema)
    if len(column_specs) > MAX_EXTRA_COLUMNS:
        raise TooManyKeysError(
            f"over {MAX_EXTRA_COLUMNS} undeclared keys, such as {key_stats[-1].caminho!r}"
        )
    extras = (
        leaf_values.filter("tipo != 'null'")
        .repartition(*join_keys)
        .groupBy(*join_keys, "caminho")
        .agg(first("valor").alias("valor"))
        .groupBy(*join_keys)
        .agg(expr("map_from_entries(collect_list(struct(caminho, valor))) AS _extras"))
    )
    extra_cols = [
        try_element_at("_extras", lit(path))
        .cast(dtype)
        .alias(name, metadata={_PATH_METADATA: path})
        for path, (name, dtype) in column_specs.items()
    ]
    return sales.join(extras, join_keys, "left").select(*sales.columns, *extra_cols)


def extra_columns_equal(schema: StructType, left: Column, right: Column) -> Column:
    """Check whether two structs have equal JSON values in the extra columns of ``schema``.

    Numbers are compared by value, so 1e2 equals 100.
    """

    def to_canonical_string(value: Column) -> Column:
        is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
        # A JSON round trip also normalizes the format of numbers inside arrays.
        normalized = ifnull(to_json(try_parse_json(to_json(value))), to_json(value))
        return when(
            is_number, (value.try_cast("double") + 0.0).cast("string")
        ).otherwise(normalized)

    def values_equal(a: Column, b: Column) -> Column:
        return to_json(a).eqNullSafe(to_json(b)) | to_canonical_string(a).eqNullSafe(
            to_canonical_string(b)
        )

    if not (names := [field.name for field in get_extra_fields(schema).values()]):
        return lit(True)
    value_arrays = (
        array(*(row[name].cast("variant") for name in names)) for row in (left, right)
    )
    return ~array_contains(zip_with(*value_arrays, values_equal), False)


def unpivot_extra_columns(wide_df: DataFrame) -> DataFrame:
    """Unpivot the columns from ``add_extra_columns`` by original JSON path, dropping nulls.

    ``texto`` holds a string or boolean; ``numero`` holds a number or an array length.
    """
    pairs = [
        struct(
            lit(path).alias("key"),
            column_named(field.name).cast("variant").alias("value"),
        )
        for path, field in get_extra_fields(wide_df.schema).items()
    ]
    entries = array(*pairs).cast("array<struct<key:string,value:variant>>")
    return (
        wide_df.select("bronze_id", inline(entries))
        .filter("value IS NOT NULL")
        .withColumn("tipo", json_type("value"))
        .selectExpr(
            "bronze_id",
            "key AS coluna",
            "tipo",
            "CASE WHEN tipo IN ('string', 'boolean') THEN CAST(value AS STRING) END AS texto",
            """CASE tipo WHEN 'number' THEN try_cast(value AS DOUBLE)
                         WHEN 'array' THEN array_size(try_cast(value AS ARRAY<VARIANT>))
               END AS numero""",
        )
    )
