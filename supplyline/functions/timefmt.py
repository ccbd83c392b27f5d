"""Time parsing and day arithmetic.  Days are UTC calendar days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ISO 8601 date-time with optional fraction and optional offset, nothing before or after
#: (``\z``: a trailing line break does not match).
ISO8601_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_iso8601(text: Column) -> Column:
    """Parse ISO 8601 text to a UTC timestamp cut to microseconds; null when unreadable.

    Text without an offset is UTC.
    """
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO8601_PATTERN), F.try_to_timestamp(zoned))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(ts)


def days_ago(ts: Column, as_of: _dt.date | str) -> Column:
    """Whole days from the UTC date of ``ts`` to ``as_of``; null when ``ts`` is null."""
    return F.datediff(F.lit(str(as_of)).cast("date"), F.to_date(ts))
