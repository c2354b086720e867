"""Sums and means that stay exact regardless of row order, partitioning or magnitude.

Summing doubles accumulates floating-point error, which shows up when rounding to cents. These
functions use each amount's decimal representation, to 18 places, and round the sum only once.

Summing ``DECIMAL`` values would allocate a ``BigDecimal`` per row. Instead, each amount is split
into three integers stored as doubles, which sum exactly up to 2**53 in the generated code of a hash
aggregate. This also prevents a single extreme price from failing the job with an overflow.

Amounts are passed as column names or SQL expressions, and window specifications as SQL.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr


class _AmountParts(NamedTuple):
    """SQL expressions for an amount's whole units, millionths and next 12 decimal places."""

    units: str
    millionths: str
    rest: str


def _split_amount(amount: str) -> _AmountParts:
    units = f"rint({amount})"
    millionths = f"rint((({amount}) - {units}) * 1e6)"
    fraction = (
        f"try_cast({amount} AS DECIMAL(37, 18)) - try_cast({units} AS DECIMAL(19, 0))"
    )
    remainder = (
        f"bigint(({fraction}) * {10**18}) - try_cast({millionths} AS BIGINT) * {10**12}"
    )
    # Fast path for typical prices: this guarantees a zero remainder without computing it.
    has_no_remainder = (
        f"abs({amount}) < 1e9 AND rint(({amount}) * 1e6) / 1e6 = ({amount})"
    )
    return _AmountParts(
        units, millionths, f"if({has_no_remainder}, 0D, coalesce({remainder}, 0D))"
    )


def _combine_parts(parts: _AmountParts) -> str:
    """Return SQL that combines the parts into the nearest double.

    Falls back to whole units on decimal overflow, as a double that large has no fractional part.
    """
    unscaled = f"""(try_cast({parts.units} AS DECIMAL(19, 0)) * {10**6}
        + try_cast({parts.millionths} AS DECIMAL(24, 0))) * {10**12}
        + try_cast({parts.rest} AS DECIMAL(30, 0))"""
    return f"coalesce(double(concat(string({unscaled}), 'e-18')), {parts.units})"


def _sum_parts(parts: Iterable[str], over: str | None = None) -> _AmountParts:
    over_clause = "" if over is None else f" OVER ({over})"
    return _AmountParts(*(f"sum({part}){over_clause}" for part in parts))


def _as_struct(parts: _AmountParts) -> Column:
    fields = ", ".join(f"{part} AS {name}" for name, part in parts._asdict().items())
    return expr(f"struct({fields})")


def exact_sum(amount: str, over: str | None = None) -> Column:
    """Return the decimal sum of a group or window as a double, or null if there are no values."""
    return expr(_combine_parts(_sum_parts(_split_amount(amount), over)))


def total(amount: str, over: str | None = None) -> Column:
    """Return the same result as ``exact_sum``, but 0 if there are no values."""
    return expr(
        f"coalesce({_combine_parts(_sum_parts(_split_amount(amount), over))}, 0D)"
    )


def exact_mean(amount: str) -> Column:
    """Return the exact sum divided by the non-null count, or null if there are no values."""
    return expr(
        f"try_divide({_combine_parts(_sum_parts(_split_amount(amount)))}, count({amount}))"
    )


def exact_difference(left: str, right: str) -> Column:
    """Compute ``left - right`` without floating-point error, so 30.3 - 10.1 gives 20.2."""
    return expr(
        _combine_parts(
            _AmountParts(
                *map("{} - {}".format, _split_amount(left), _split_amount(right))
            )
        )
    )


def subtotal(amount: str) -> Column:
    """Sum a group into a struct for ``sum_subtotals``, keeping precision a double could lose."""
    return _as_struct(_sum_parts(_split_amount(amount)))


def as_subtotal(amount: str) -> Column:
    """Convert a single amount to a ``subtotal`` struct."""
    return _as_struct(_split_amount(amount))


def sum_subtotals(subtotals: str, over: str | None = None) -> Column:
    """Aggregate ``subtotals`` into the ``total`` of their underlying amounts."""
    parts = (f"({subtotals}).{name}" for name in _AmountParts._fields)
    return expr(f"coalesce({_combine_parts(_sum_parts(parts, over))}, 0D)")


def merge_subtotals(subtotals: str) -> Column:
    """Aggregate ``subtotals`` into a single ``subtotal`` struct."""
    return _as_struct(
        _sum_parts(f"({subtotals}).{name}" for name in _AmountParts._fields)
    )
