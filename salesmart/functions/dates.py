"""Helpers for purchase dates, months and run timestamps."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, lit, trunc, try_to_date, when

# Month label for sales with a null date.
NO_MONTH = "NaT"

_DAY_MONTH_YEAR = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"


def parse_purchase_date(text: Column) -> Column:
    """Parse a ``d/M/yyyy`` date, returning null if it is invalid or has surrounding characters."""
    return when(text.rlike(_DAY_MONTH_YEAR), try_to_date(text, "d/M/yyyy"))


def month_start(day: Column | str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than the month label."""
    return trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, returning ``NO_MONTH`` if it is null."""
    return coalesce(date_format(day, "yyyy-MM"), lit(NO_MONTH))


def to_timestamp_ntz(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` unaffected by the system or session time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current naive UTC time. A run reads it once and passes it to each stage."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
