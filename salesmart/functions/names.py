"""Quoting for column names that come from the data."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")
