"""Date helpers: ingest dates, range bounds and date headers."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEADER = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_BOUND = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
_MICROS_PER_DAY = 86_400_000_000


def ingest_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The ingest date of a visit, from its partition columns."""
    return F.make_date(F.col(year), F.col(month), F.col(day))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def parse_date_header(text: Column) -> Column:
    """Date named by a ``YYYY-M-D`` header (1-2 digit month and day, no spaces); NULL if invalid.

    Year 0 is refused: the parser would accept it, but it is not a calendar year.
    """
    parsed = F.when(text.rlike(_HEADER), F.try_to_date(text, "yyyy-M-d"))
    return F.when(F.year(parsed) >= 1, parsed)


def parse_date_bound(value: dt.date | str | None, name: str = "bound") -> dt.date:
    """Validate one range bound given as a date or ``YYYY-M-D`` text; raise ``ValueError`` if bad."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if value is None or not isinstance(value, str) or not _BOUND.fullmatch(value):
        raise ValueError(f"{name} must be a date written YYYY-MM-DD, got {value!r}")
    y, m, d = (int(p) for p in value.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError as exc:
        raise ValueError(f"{name} {value!r} is not a calendar date") from exc


def parse_range_bounds(start, end) -> tuple[dt.date, dt.date]:
    """Validate an inclusive date range; raise ``ValueError`` for bad or reversed bounds."""
    lo = parse_date_bound(start, "start")
    hi = parse_date_bound(end, "end")
    if hi < lo:
        raise ValueError(f"end {hi} is before start {lo}")
    return lo, hi


def date_range_condition(
    start: dt.date, end: dt.date, year: str = "year", month: str = "month", day: str = "day"
) -> Column:
    """``start <= (year, month, day) <= end`` written as plain comparisons.

    Plain comparisons on the partition columns prune directory partitions and
    are pushed to the Parquet reader for row-group skipping; the extra
    ``year BETWEEN`` term lets a metastore prune by year alone.
    """
    y, m, d = F.col(year), F.col(month), F.col(day)
    after_start = (y > start.year) | (
        (y == start.year) & ((m > start.month) | ((m == start.month) & (d >= start.day)))
    )
    before_end = (y < end.year) | (
        (y == end.year) & ((m < end.month) | ((m == end.month) & (d <= end.day)))
    )
    return y.between(start.year, end.year) & after_start & before_end
