"""Row filters shared by the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encounter_analytics.functions.ages import age_in_years
from encounter_analytics.functions.dates import date_range_condition, parse_range_bounds


def filter_date_range(visits: DataFrame, start, end) -> DataFrame:
    """Keep visits whose ingest date lies in ``[start, end]``, both inclusive.

    Bounds are dates or ``YYYY-M-D`` text and are checked before any data is
    read: malformed, impossible or reversed bounds raise ``ValueError``.
    """
    lo, hi = parse_range_bounds(start, end)
    return visits.where(date_range_condition(lo, hi))


def with_age(visits: DataFrame, as_of: dt.date | str, accept_iso: bool = False, name: str = "age") -> DataFrame:
    """Add the age in whole years on ``as_of`` read from ``birth_date``."""
    return visits.withColumn(name, age_in_years(F.col("birth_date"), as_of, accept_iso))


def filter_aged_diagnosed(visits: DataFrame, as_of: dt.date | str, accept_iso: bool = False) -> DataFrame:
    """Keep visits with a readable age and a diagnosis that is neither NULL nor ''.

    Adds the ``age`` column. Blank or padded diagnoses are ordinary values.
    """
    return with_age(visits, as_of, accept_iso).where(
        F.col("age").isNotNull() & F.col("diagnosis").isNotNull() & (F.col("diagnosis") != "")
    )
