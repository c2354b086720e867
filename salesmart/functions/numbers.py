"""Expressions for parsing, rounding and comparing numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide, when

_DECIMAL_NOTATION = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, returning null for anything else.

    A plain cast would also accept ``3d``, ``0x1p3`` and ``NaN``.
    """
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NOTATION) & (F.abs(number) < math.inf), number)


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back, matching NumPy.

    ``round`` and ``bround`` use the decimal representation instead and differ on values like 1.015.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous`` to ``current``, or null if ``previous`` is 0."""
    return (try_divide(current, previous) - 1) * 100
