"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown. Use at most once per ``select``.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse every document twice. A filter on a generator's output cannot be pushed down.
    """
    return explode(array(value))
