"""Keeping stored visit tables right: repairing days, refreshing summaries, moving shifted names back, and
copies without identities.

All tables are Parquet folders partitioned by ``year, month, day``. Only the days that change are
rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encounter_analytics.functions.ages import age_in_years
from encounter_analytics.operators.filters import filter_date_range
from encounter_analytics.plans.reports import count_by
from encounter_analytics.schemas import PARTITION_COLUMNS, VISIT_COLUMNS
from encounter_analytics.sources.visits import replace_days, write_partitioned
from encounter_analytics.workspace import new_run_dir

SUMMARY_KEYS = [*PARTITION_COLUMNS, "faculty", "diagnosis"]
SUMMARY_SCHEMA = "faculty string, diagnosis string, patient_count bigint, year int, month int, day int"


def reingest_visit_days(fresh: DataFrame, target: str, start: dt.date | str, end: dt.date | str) -> None:
    """Replace each day of ``[start, end]`` for which there are fresh visits by exactly those visits.

    Days without fresh visits, inside the range or not, keep their rows and files. Running it
    again changes nothing.
    """
    replace_days(filter_date_range(fresh, start, end).select(*VISIT_COLUMNS), target)


def daily_diagnosis_summary(visits: DataFrame) -> DataFrame:
    """Visit rows per ingest date, faculty and diagnosis; NULLs form groups of their own."""
    return count_by(visits, SUMMARY_KEYS)


def write_daily_diagnosis_summary(visits: DataFrame, target: str) -> None:
    """Count all visits once and store the summary as a new table."""
    write_partitioned(daily_diagnosis_summary(visits), target, mode="errorifexists")


def refresh_daily_diagnosis_summary(new_visits: DataFrame, target: str) -> None:
    """Add newly ingested visits to a stored summary, reading and rewriting only the days that they have.

    The new rows of these days are complete in a table of their own before the summary changes, so the
    update never adds to days that it has already written.
    """
    spark = new_visits.sparkSession
    staged = new_run_dir(spark, "summary_update")
    write_partitioned(daily_diagnosis_summary(new_visits), f"{staged}/added", mode="errorifexists")
    added = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{staged}/added")
    # At most one row per calendar day, so this side is always small enough to send everywhere.
    days = F.broadcast(added.select(*PARTITION_COLUMNS).distinct())
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(target).join(days, PARTITION_COLUMNS, "left_semi")
    total = stored.unionByName(added).groupBy(*SUMMARY_KEYS).agg(F.sum("patient_count").alias("patient_count"))
    write_partitioned(total, f"{staged}/total", mode="errorifexists")
    replace_days(spark.read.schema(SUMMARY_SCHEMA).parquet(f"{staged}/total"), target)


def repair_shifted_visits(visits: DataFrame) -> DataFrame:
    """Move hospital, faculty and room back where a missing doctor had shifted them by one column.

    Departments are learned from complete visits (doctor and room present): texts that occur as their
    faculty and never as their hospital. A visit without doctor and room whose hospital is a
    department is shifted. All other visits stay as they are, and a second repair changes nothing.
    Only visits without doctor and room take part in the join.
    """
    complete = visits.where("doctor_name is not null and room is not null")
    hospitals = complete.select("hospital_name").distinct()
    departments = complete.select(F.col("faculty").alias("hospital_name")).distinct().join(hospitals, "hospital_name", "left_anti")
    suspect = F.col("doctor_name").isNull() & F.col("room").isNull() & F.col("hospital_name").isNotNull()
    checked = visits.where(suspect).join(departments.withColumn("shifted", F.lit(True)), "hospital_name", "left")
    shifted = F.col("shifted").isNotNull()
    moved = {
        "room": F.when(shifted, F.col("faculty")),
        "faculty": F.when(shifted, F.col("hospital_name")).otherwise(F.col("faculty")),
        "hospital_name": F.when(~shifted, F.col("hospital_name")),
    }
    repaired = checked.select(*[moved[c].alias(c) if c in moved else c for c in VISIT_COLUMNS])
    return visits.where(~suspect).select(*VISIT_COLUMNS).unionByName(repaired)


def keyed_digest(value: Column, secret: Column) -> Column:
    """A digest of the value that nobody can work out without the secret; NULL for NULL."""
    inner = F.unhex(F.sha2(F.concat(secret, F.lit("\n"), value), 256))
    return F.sha2(F.concat(secret.cast("binary"), inner), 256)


def deidentify_visits(visits: DataFrame, secret: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Visits without names, numbers and addresses, on which the reports still give the same answers.

    ``patient_key`` stands for the patient id: equal ids have equal keys. ``age`` on ``as_of`` replaces
    the birth date. ``secret`` has one row with one text column. It is read when the job runs, so neither
    the plan nor the copy holds it; whoever keeps it can make matching keys later. A job without a
    secret fails.
    """
    key = F.coalesce(secret.scalar(), F.raise_error(F.lit("no secret for the patient keys")).cast("string"))
    return visits.select(
        keyed_digest(F.col("patient_id"), key).alias("patient_key"),
        "gender",
        age_in_years(F.col("birth_date"), as_of).alias("age"),
        *[c for c in VISIT_COLUMNS if c in ("doctor_name", "faculty", "room", "hospital_name", "diagnosis", "services")],
        *PARTITION_COLUMNS,
    )
