"""Helpers for inspecting JSON values stored as Spark variants."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Disable two non-standard extensions that Spark's JSON reader accepts by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def members(value: Column) -> Column:
    """Convert a JSON object to a map, returning null for any other JSON type."""
    return value.try_cast("map<string,variant>")


def json_type(column: str) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``.

    Spark reports a SQL type, such as ``DECIMAL(3,1)``; its first three letters identify it.
    """
    return expr(f"""element_at(
            map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
                'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object'),
            left(schema_of_variant({column}), 3))""")
