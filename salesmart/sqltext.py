"""Reference DuckDB SQL for the queries, written independently of the Spark code to test it.

Each statement is stored in the ``sql`` folder next to its query and reads the input tables by
name. A ``${name}`` placeholder expands to another statement as a subquery.
"""

import re
from pathlib import Path

_SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement called ``name`` exists."""
    return name in _SQL_PATHS


def load_sql(name: str) -> str:
    """Load the SQL statement called ``name``, recursively expanding its placeholders."""
    sql = _SQL_PATHS[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", sql)
