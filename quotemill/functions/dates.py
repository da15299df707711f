"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    raise_error,
    replace,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def parse_date(text: Column, strict: bool = False) -> Column:
    """Parse a valid ``yyyyMMdd`` date of exactly eight digits.

    Any other string returns null, or fails the job if ``strict`` is set.
    """
    # Casting an ISO string is several times cheaper than parsing with a datetime pattern.
    iso = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    parsed = when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso.try_cast("date"))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("Not a yyyyMMdd date: "), text))
    return coalesce(parsed, when(text.isNotNull(), parse_error))


def format_date(day: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return replace(day.cast("date").cast("string"), lit("-"))


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def before_utc_date(moment: Column, cutoff: date) -> Column:
    """Check if a timestamp is before 00:00 UTC on ``cutoff``. Supports predicate pushdown."""
    return moment < lit(f"{cutoff.isoformat()}T00:00:00Z").cast("timestamp")
