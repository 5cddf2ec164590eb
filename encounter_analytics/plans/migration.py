"""Moving visits that an older job stored as delimited text into the typed visit table.

A line holds the 15 data columns separated by U+0001; U+0002 separates the services, and a field or
service that is exactly ``\\N`` is NULL. The ingest date is in the file's path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encounter_analytics.functions.dates import parse_date_header
from encounter_analytics.schemas import VISIT_DATA_COLUMNS

_FOLDERS = r"(?:^|/)year=0*([0-9]{1,4})/month=0*([0-9]{1,2})/day=0*([0-9]{1,2})/"


def partition_date(path: Column) -> Column:
    """The date named by consecutive ``year=, month=, day=`` folders of a path; NULL if there is none."""
    year, month, day = (F.regexp_extract(path, _FOLDERS, i) for i in (1, 2, 3))
    return parse_date_header(F.when(year != "", F.concat_ws("-", F.lpad(year, 4, "0"), month, day)))


def _read(lines: DataFrame) -> DataFrame:
    fields = F.split("line", "\x01")
    return lines.withColumns({"fields": fields, "date": partition_date(F.col("source_file"))})


def _is_visit() -> Column:
    return (F.size("fields") == len(VISIT_DATA_COLUMNS)) & F.col("date").isNotNull()


def _value(text: Column) -> Column:
    return F.when(text != "\\N", text)


def stored_visits(lines: DataFrame) -> DataFrame:
    """Visit rows of all readable stored lines; repeated lines repeat rows."""
    good = _read(lines).where(_is_visit())

    def column(place: int, name: str) -> Column:
        value = _value(F.get("fields", F.lit(place)))
        if name == "services":
            value = F.when(value == "", F.array().cast("array<string>")).otherwise(F.transform(F.split(value, "\x02"), _value))
        return value.alias(name)

    date = F.col("date")
    return good.select(
        *[column(i, c) for i, c in enumerate(VISIT_DATA_COLUMNS)],
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
    )


def unreadable_stored_lines(lines: DataFrame) -> DataFrame:
    """Stored lines that give no visit, unchanged: a wrong number of fields, or no date in the path."""
    return _read(lines).where(~_is_visit()).select(*lines.columns)
