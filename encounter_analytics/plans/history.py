"""Whole-table reports over the ingest-date axis: daily, monthly, running and rolling counts.

Counts are aggregated per key and day first; windows then run over those
aggregated rows only (one row per key and day), never over raw visits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encounter_analytics.functions.dates import ingest_date, parse_range_bounds
from encounter_analytics.operators.filters import filter_date_range
from encounter_analytics.operators.ranking import top_one_per_group
from encounter_analytics.operators.totals import attach_group_totals
from encounter_analytics.plans.quality import duplicate_visit_rows
from encounter_analytics.plans.reports import count_by
from encounter_analytics.schemas import PARTITION_COLUMNS, UNIDENTIFIED_PATIENT


def _daily(visits: DataFrame, keys: list[str], name: str = "day_count") -> DataFrame:
    """Rows per key and ingest date, dropping rows whose keys are NULL."""
    counts = count_by(visits, [*keys, "year", "month", "day"], drop_null=keys, name=name)
    return counts.select(*keys, ingest_date().alias("ingest_date"), name)


def daily_total_patients(visits: DataFrame) -> DataFrame:
    """Visit rows per ingest date present: ``ingest_date, total_patients``."""
    return _daily(visits, [], "total_patients")


def cumulative_patients_per_doctor(visits: DataFrame) -> DataFrame:
    """Per doctor and ingest date with visits: that day's rows and the running total to date."""
    daily = _daily(visits, ["doctor_name"])
    w = Window.partitionBy("doctor_name").orderBy("ingest_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("running_total", F.sum("day_count").over(w))


def rolling_7day_patients_per_faculty(visits: DataFrame) -> DataFrame:
    """Per faculty and day with visits: that day's rows and rows over it and the six days before.

    The frame is a range over calendar days, so days without visits count 0.
    """
    daily = _daily(visits, ["faculty"])
    w = Window.partitionBy("faculty").orderBy(F.unix_date("ingest_date")).rangeBetween(-6, 0)
    return daily.withColumn("week_count", F.sum("day_count").over(w))


def monthly_patients_per_faculty(visits: DataFrame) -> DataFrame:
    """Visit rows per ingest month and non-NULL faculty."""
    return count_by(visits, ["year", "month", "faculty"], drop_null=["faculty"])


def doctor_monthly_workload(visits: DataFrame) -> DataFrame:
    """Visit rows per ingest month and non-NULL doctor."""
    return count_by(visits, ["year", "month", "doctor_name"], drop_null=["doctor_name"])


def monthly_disease_rate_per_faculty(visits: DataFrame) -> DataFrame:
    """Each diagnosis's share of its faculty's visits within each ingest month."""
    counts = count_by(visits, ["year", "month", "faculty", "diagnosis"], drop_null=["faculty"])
    return attach_group_totals(counts, ["year", "month", "faculty"], share="disease_rate").select(
        "year", "month", "faculty", "diagnosis", "patient_count", "total_patients", "disease_rate"
    )


def most_common_disease_by_month(visits: DataFrame) -> DataFrame:
    """Top diagnosis of each faculty in each ingest month; ties to the smallest, NULL last."""
    counts = count_by(visits, ["year", "month", "faculty", "diagnosis"], drop_null=["faculty"])
    return top_one_per_group(counts, ["year", "month", "faculty"], "diagnosis", "patient_count")


def visits_per_patient(visits: DataFrame) -> DataFrame:
    """Visit history size per non-NULL patient id: rows, distinct days, first and last date.

    A two-level aggregation: rows per (patient, day) first, then per patient.
    A placeholder id shared by many visits is thus spread over many tasks by
    day, and no row is duplicated for the distinct count.
    """
    per_day = _daily(visits, ["patient_id"], "n")
    return per_day.groupBy("patient_id").agg(
        F.sum("n").alias("visit_count"),
        F.count(F.lit(1)).alias("distinct_days"),
        F.min("ingest_date").alias("first_date"),
        F.max("ingest_date").alias("last_date"),
    )


def return_visits_per_faculty(visits: DataFrame, start, end, within_days: int = 30) -> DataFrame:
    """Per faculty: its stays in ``[start, end]``, and those whose patient came back within some days.

    A stay is one faculty, identified patient and ingest date. A later visit counts in any faculty
    or none, also after ``end``. The days of a patient are made distinct first, so the search for
    the next one looks at one row per patient and day and needs no join of visits with visits.
    """
    lo, hi = parse_range_bounds(start, end)
    known = F.col("patient_id").isNotNull() & (F.col("patient_id") != UNIDENTIFIED_PATIENT)
    days = (
        filter_date_range(visits, lo, hi + dt.timedelta(days=within_days))
        .where(known)
        .groupBy("patient_id", ingest_date().alias("ingest_date"))
        .agg(F.collect_set("faculty").alias("faculties"))
    )
    following = F.lead("ingest_date").over(Window.partitionBy("patient_id").orderBy("ingest_date"))
    returned = F.coalesce(F.date_diff(following, F.col("ingest_date")) <= within_days, F.lit(False))
    stays = days.withColumn("back", returned).where(F.col("ingest_date") <= F.lit(hi))
    return (
        stays.select(F.explode("faculties").alias("faculty"), "back")
        .groupBy("faculty")
        .agg(F.count(F.lit(1)).alias("stays"), F.count_if("back").alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("stays"))
    )


def weekly_diagnosis_excess(visits: DataFrame, weeks: int = 8) -> DataFrame:
    """Per week and diagnosis: visits, their average over the weeks before, and the difference.

    Weeks start on Monday. Repeated rows count once, as replayed batches would look like outbreaks. The
    first ``weeks`` weeks of the table have no full comparison and give no rows.
    """
    monday = F.date_trunc("week", ingest_date()).cast("date")
    first = visits.agg(F.date_add(F.min(monday), 7 * weeks)).scalar()
    named = F.col("diagnosis").isNotNull() & (F.col("diagnosis") != "")
    # All rows are counted, less the surplus copies of repeated ones, so no whole rows are shuffled.
    columns = [*PARTITION_COLUMNS, "diagnosis"]
    surplus = duplicate_visit_rows(visits).select(*columns, (1 - F.col("copies")).alias("n"))
    rows = visits.select(*columns, F.lit(1).cast("long").alias("n")).unionByName(surplus)
    counts = rows.where(named).groupBy(monday.alias("week_start"), "diagnosis").agg(F.sum("n").alias("visit_count"))
    before = Window.partitionBy("diagnosis").orderBy(F.unix_date("week_start")).rangeBetween(-7 * weeks, -1)
    expected = F.coalesce(F.sum("visit_count").over(before), F.lit(0)) / weeks
    return (
        counts.withColumn("expected", expected)
        .withColumn("excess", F.col("visit_count") - F.col("expected"))
        .where(F.col("week_start") >= first)
    )


def patient_register(visits: DataFrame) -> DataFrame:
    """One record per identified patient: the latest known value of each personal column, and all record numbers.

    Each column is taken from the latest day that has a value for it (not NULL, empty or only spaces), so a
    record may combine several visits. Of several values on that day the first in code-point order is taken.
    """
    age = -F.unix_date(ingest_date())

    def latest(name: str):
        value = F.when(F.trim(name) != "", F.struct(age.alias("age"), F.col(name).alias("value")))
        return F.min(value).getField("value").alias(name)

    return (
        visits.where(F.col("patient_id") != UNIDENTIFIED_PATIENT)
        .groupBy("patient_id")
        .agg(
            *[latest(c) for c in ("subscriber_id", "patient_name", "gender", "birth_date", "address")],
            F.sort_array(F.collect_set("medical_record")).alias("medical_records"),
        )
    )
