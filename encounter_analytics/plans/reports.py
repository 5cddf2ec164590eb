"""Date-range reports on the visit table.

Each report takes visits already restricted to a date range (see
``operators.filter_date_range``) and returns a small aggregated DataFrame.
Every report aggregates on the executors with partial (map-side) aggregation
before its shuffle, so hot keys collapse early and only aggregated rows move.
A "patient" count is a count of visit rows, repeated rows included.

Grouping keys are compared exactly (case, spaces and Unicode form matter).
Spark keeps NULL keys as a group, so each report states which NULLs it drops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encounter_analytics.functions.ages import age_band
from encounter_analytics.functions.math import truncated_mean
from encounter_analytics.functions.services import service_labels, service_rows
from encounter_analytics.operators.filters import filter_aged_diagnosed, with_age
from encounter_analytics.operators.ranking import top_n_per_group, top_one_per_group
from encounter_analytics.operators.services import explode_services
from encounter_analytics.operators.totals import attach_group_totals


def count_by(visits: DataFrame, keys: list[str], drop_null: list[str] | None = None, name: str = "patient_count") -> DataFrame:
    """Rows per key combination, after dropping rows whose ``drop_null`` keys are NULL."""
    for k in drop_null or []:
        visits = visits.where(F.col(k).isNotNull())
    return visits.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def total_patients(visits: DataFrame) -> DataFrame:
    """One row: ``total_patients`` = number of visit rows (0 for an empty range)."""
    return visits.agg(F.count(F.lit(1)).alias("total_patients"))


def patients_per_doctor(visits: DataFrame) -> DataFrame:
    """Visits per non-NULL ``doctor_name``: ``doctor_name, patient_count``."""
    return count_by(visits, ["doctor_name"], drop_null=["doctor_name"])


def patients_per_faculty(visits: DataFrame) -> DataFrame:
    """Visits per non-NULL ``faculty``: ``faculty, patient_count``."""
    return count_by(visits, ["faculty"], drop_null=["faculty"])


def faculty_diagnosis_counts(visits: DataFrame) -> DataFrame:
    """Visits per ``(faculty, diagnosis)``; NULL faculty and NULL diagnosis are groups too."""
    return count_by(visits, ["faculty", "diagnosis"])


def faculty_totals(counts: DataFrame) -> DataFrame:
    """Re-aggregate faculty-diagnosis counts per non-NULL faculty: ``faculty, total_patients``."""
    return (
        counts.where(F.col("faculty").isNotNull())
        .groupBy("faculty")
        .agg(F.sum("patient_count").alias("total_patients"))
    )


def attach_faculty_totals(counts: DataFrame) -> DataFrame:
    """Add each faculty's ``total_patients`` to faculty-diagnosis counts; NULL faculties drop out."""
    return attach_group_totals(counts.where(F.col("faculty").isNotNull()), ["faculty"])


def sorted_report(report: DataFrame, *keys: str) -> DataFrame:
    """A report in ascending key order, for presentation; the reports themselves are unordered."""
    return report.orderBy(*[F.asc_nulls_last(k) for k in keys])


def disease_rate_per_faculty(visits: DataFrame) -> DataFrame:
    """Each diagnosis's share of its faculty's visits.

    NULL faculties are dropped; a NULL diagnosis is its own row and part of the
    faculty total. Columns: ``faculty, diagnosis, patient_count,
    total_patients, disease_rate``.
    """
    counts = count_by(visits, ["faculty", "diagnosis"], drop_null=["faculty"])
    return attach_group_totals(counts, ["faculty"], share="disease_rate").select(
        "faculty", "diagnosis", "patient_count", "total_patients", "disease_rate"
    )


def most_common_disease(visits: DataFrame) -> DataFrame:
    """Top diagnosis per non-NULL faculty; ties to the smallest diagnosis, NULL last."""
    counts = count_by(visits, ["faculty", "diagnosis"], drop_null=["faculty"])
    return top_one_per_group(counts, ["faculty"], "diagnosis", "patient_count")


def _band_counts(banded: DataFrame, group: list[str]) -> DataFrame:
    band = F.col("band")
    return banded.groupBy(*group).agg(
        F.count_if(band == "children").alias("children_count"),
        F.count_if(band == "adults").alias("adults_count"),
        F.count_if(band == "elders").alias("elders_count"),
    )


def age_band_counts(visits: DataFrame, as_of: dt.date | str, accept_iso: bool = False) -> DataFrame:
    """One row of visit counts per age band; unreadable ages count nowhere."""
    banded = with_age(visits, as_of, accept_iso).withColumn("band", age_band(F.col("age")))
    return _band_counts(banded, [])


def age_band_by_faculty(visits: DataFrame, as_of: dt.date | str, accept_iso: bool = False) -> DataFrame:
    """Age band counts per non-NULL faculty."""
    banded = (
        with_age(visits.where(F.col("faculty").isNotNull()), as_of, accept_iso)
        .withColumn("band", age_band(F.col("age")))
    )
    return _band_counts(banded, ["faculty"])


def average_age_by_diagnosis(visits: DataFrame, as_of: dt.date | str, accept_iso: bool = False) -> DataFrame:
    """Mean age per diagnosis, truncated toward zero, over visits with an age and a diagnosis."""
    return (
        filter_aged_diagnosed(visits, as_of, accept_iso)
        .groupBy("diagnosis")
        .agg(truncated_mean(F.col("age")).alias("average_age"))
    )


def average_age_by_faculty_diagnosis(visits: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Mean age (truncated) and visits used, per non-NULL faculty and diagnosis."""
    return (
        filter_aged_diagnosed(visits.where(F.col("faculty").isNotNull()), as_of)
        .groupBy("faculty", "diagnosis")
        .agg(truncated_mean(F.col("age")).alias("average_age"), F.count(F.lit(1)).alias("visits"))
    )


def aged_diagnosed_visits(visits: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Visits with a readable age and a diagnosis: ``id, patient_id, diagnosis, birth_date, age``."""
    return filter_aged_diagnosed(visits, as_of).select("id", "patient_id", "diagnosis", "birth_date", "age")


def diagnosis_share_by_age_band(visits: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each diagnosis's share of visits within each age band (NULL ages dropped)."""
    banded = with_age(visits, as_of).withColumn("band", age_band(F.col("age"))).where(F.col("band").isNotNull())
    counts = count_by(banded, ["band", "diagnosis"])
    # Three bands at most, so the band totals are a tiny, safely broadcast table.
    return attach_group_totals(counts, ["band"], total="band_total", share="share", bounded=True).select(
        "band", "diagnosis", "patient_count", "share"
    )


def service_counts(visits: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Occurrences per service label: ``service, total``.

    With ``keep_empty`` visits with an empty or all-NULL list count once under
    ``''``; NULL lists count nowhere.
    """
    return explode_services(visits.select("services"), keep_empty).groupBy("service").agg(
        F.count(F.lit(1)).alias("total")
    )


def services_per_room(visits: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Service rows per non-NULL room: ``room, total_service``.

    A row contributes its listed services, or 1 (0 without ``keep_empty``) when
    its list is NULL, empty or all NULL. No explode is needed.
    """
    return (
        visits.where(F.col("room").isNotNull())
        .groupBy("room")
        .agg(F.sum(service_rows(F.col("services"), 1 if keep_empty else 0)).cast("long").alias("total_service"))
    )


def services_per_room_daily(visits: DataFrame) -> DataFrame:
    """Service rows per non-NULL room and ingest date (empty lists count 1)."""
    return (
        visits.where(F.col("room").isNotNull())
        .groupBy("room", "year", "month", "day")
        .agg(F.sum(service_rows(F.col("services"), 1)).cast("long").alias("total_service"))
        .select("room", F.make_date("year", "month", "day").alias("ingest_date"), "total_service")
    )


def service_counts_by_faculty(visits: DataFrame) -> DataFrame:
    """Listed service occurrences per non-NULL faculty: ``faculty, service, total``."""
    return (
        explode_services(visits.where(F.col("faculty").isNotNull()).select("faculty", "services"), keep_empty=False)
        .groupBy("faculty", "service")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def service_gender_counts(visits: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Service occurrences per ``(service, gender)`` for non-NULL genders, in long form."""
    return (
        explode_services(visits.where(F.col("gender").isNotNull()).select("gender", "services"), keep_empty)
        .groupBy("service", "gender")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def service_gender_pivot(visits: DataFrame, genders: list[str] | None = None, keep_empty: bool = True) -> DataFrame:
    """Service x gender counts: one row per service, one zero-filled column per gender.

    Columns are the given ``genders`` or else all observed ones. They are named
    ``gender_<value>``; where names differ only in case, later ones get a number,
    so that the result can be written to any table.
    """
    pivoted = service_gender_counts(visits, keep_empty).groupBy("service").pivot("gender", genders).sum("total")
    names: list[str] = []
    taken: set[str] = set()
    for value in pivoted.columns[1:]:
        name, number = f"gender_{value}", 1
        while name.lower() in taken:
            number += 1
            name = f"gender_{value}_{number}"
        taken.add(name.lower())
        names.append(name)
    # Zeros are filled in under plain names, since a gender may hold any character.
    plain = pivoted.toDF("service", *[f"c{i}" for i in range(len(names))])
    return plain.fillna(0).toDF("service", *names)


def top_services_per_room(visits: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most used listed services per non-NULL room: ``room, rank, service, total``."""
    counts = (
        explode_services(visits.where(F.col("room").isNotNull()).select("room", "services"), keep_empty=False)
        .groupBy("room", "service")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    return top_n_per_group(counts, ["room"], "service", "total", n).select("room", "rank", "service", "total")


def top_doctors_per_faculty(visits: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` busiest doctors per faculty: ``faculty, rank, doctor_name, patient_count``."""
    counts = count_by(visits, ["faculty", "doctor_name"], drop_null=["faculty", "doctor_name"])
    return top_n_per_group(counts, ["faculty"], "doctor_name", "patient_count", n).select(
        "faculty", "rank", "doctor_name", "patient_count"
    )


def gender_counts_per_faculty(visits: DataFrame) -> DataFrame:
    """Visits per stored gender value within each faculty, with each gender's share."""
    counts = count_by(visits, ["faculty", "gender"], drop_null=["faculty", "gender"])
    return attach_group_totals(counts, ["faculty"], total="faculty_total", share="share").select(
        "faculty", "gender", "patient_count", "share"
    )


def distinct_patients_per_faculty(visits: DataFrame) -> DataFrame:
    """Distinct non-NULL patient ids and visit rows per non-NULL faculty.

    A two-level aggregation: rows per (faculty, patient) first, then per
    faculty, where each non-NULL patient counts once. A large faculty is
    spread over many tasks by patient.
    """
    per_patient = count_by(visits, ["faculty", "patient_id"], drop_null=["faculty"], name="n")
    return per_patient.groupBy("faculty").agg(
        F.count("patient_id").alias("patients"), F.sum("n").alias("visits")
    )


def service_occurrences(visits: DataFrame) -> DataFrame:
    """One row per service label occurrence, with the visit's date, faculty, room and gender.

    Empty or all-NULL lists give one ``''`` row; a NULL list gives one row with a NULL service.
    """
    return explode_services(
        visits.select("year", "month", "day", "faculty", "room", "gender", "services"), keep_empty=True, outer=True
    )


def visits_per_hospital(visits: DataFrame) -> DataFrame:
    """Visit rows per non-NULL hospital name, as stored."""
    return count_by(visits, ["hospital_name"], drop_null=["hospital_name"])


def services_ordered_together(visits: DataFrame) -> DataFrame:
    """Pairs of services listed in one visit, and how much more often than by chance (``lift``).

    Visits with the same set of services are merged first, so an order set that is used every day is
    taken apart once. Pairs are then counted map-side.
    """
    labels = F.array_sort(F.array_distinct(service_labels(F.col("services"), keep_empty=False)))
    sets = visits.select(labels.alias("labels")).where(F.size("labels") > 0).groupBy("labels").agg(F.count(F.lit(1)).alias("n"))
    total = sets.agg(F.sum("n")).scalar()
    single = sets.select(F.explode("labels").alias("service"), "n").groupBy("service").agg(F.sum("n").alias("visits"))
    first = sets.select("labels", "n", F.posexplode("labels").alias("place", "service_a"))
    others = F.slice("labels", F.col("place") + 2, F.size("labels"))
    pairs = first.select("service_a", F.explode(others).alias("service_b"), "n")
    both = pairs.groupBy("service_a", "service_b").agg(F.sum("n").alias("visits_both"))
    of_a = single.select(F.col("service").alias("service_a"), F.col("visits").alias("visits_a"))
    of_b = single.select(F.col("service").alias("service_b"), F.col("visits").alias("visits_b"))
    lift = F.col("visits_both").cast("double") * total / (F.col("visits_a").cast("double") * F.col("visits_b"))
    return both.join(of_a, "service_a").join(of_b, "service_b").select(
        "service_a", "service_b", "visits_both", "visits_a", "visits_b", lift.alias("lift")
    )
