"""Laws that tie the reports together, checked on the sf0.01 and odd tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encounter_analytics.operators import filter_date_range
from encounter_analytics.plans import history, quality, reports
from encounter_analytics.sources import read_visits

from conftest import data_dir

AS_OF = dt.date(2024, 6, 15)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    visits = read_visits(spark, f"{data_dir(request.param)}/visits.parquet")
    return visits, filter_date_range(visits, "2024-01-01", "2024-03-31")


def _dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_faculty_laws(tables):
    _, q = tables
    rates = reports.disease_rate_per_faculty(q)
    sums = _dict(rates.groupBy("faculty").agg(F.sum("disease_rate").alias("s")), "faculty", "s")
    assert all(abs(s - 1) < 1e-9 for s in sums.values())
    per_faculty = _dict(reports.patients_per_faculty(q), "faculty", "patient_count")
    assert _dict(rates.select("faculty", "total_patients").distinct(), "faculty", "total_patients") == per_faculty
    assert _dict(reports.faculty_totals(reports.faculty_diagnosis_counts(q)), "faculty", "total_patients") == per_faculty
    top = {tuple(r) for r in reports.most_common_disease(q).collect()}
    assert top <= {(r.faculty, r.diagnosis, r.patient_count) for r in rates.collect()}
    assert len(top) == len(per_faculty)


def test_counts_sum_to_totals(tables):
    visits, q = tables
    total = reports.total_patients(q).first().total_patients
    assert reports.faculty_diagnosis_counts(q).agg(F.sum("patient_count")).first()[0] == total
    bands = reports.age_band_counts(q, AS_OF).first()
    assert sum(bands) <= total
    doctors = reports.patients_per_doctor(q).agg(F.sum("patient_count")).first()[0] or 0
    assert doctors == q.where(F.col("doctor_name").isNotNull()).count()
    assert history.daily_total_patients(visits).agg(F.sum("total_patients")).first()[0] == visits.count()
    assert quality.services_per_visit_histogram(visits).agg(F.sum("visits")).first()[0] == visits.count()


def test_real_only_is_service_counts_without_empty(tables):
    _, q = tables
    with_empty = _dict(reports.service_counts(q), "service", "total")
    with_empty.pop("", None)
    real = _dict(reports.service_counts(q, keep_empty=False), "service", "total")
    # A list holding only '""' labels gives '' as a real label too; otherwise the two agree.
    real.pop("", None)
    assert real == with_empty


def test_running_totals_end_at_each_doctors_total(tables):
    visits, _ = tables
    running = history.cumulative_patients_per_doctor(visits)
    last = running.groupBy("doctor_name").agg(F.max_by("running_total", "ingest_date").alias("t"))
    assert _dict(last, "doctor_name", "t") == _dict(
        visits.where(F.col("doctor_name").isNotNull()).groupBy("doctor_name").count(), "doctor_name", "count"
    )


def test_ranks_are_unique_and_dense(tables):
    _, q = tables
    for df, group in ((reports.top_doctors_per_faculty(q), "faculty"), (reports.top_services_per_room(q), "room")):
        per_group = {}
        for r in df.collect():
            per_group.setdefault(r[group], []).append(r["rank"])
        assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_group.values())


def test_distinct_patients_at_most_visits(tables):
    _, q = tables
    assert all(r.patients <= r.visits for r in reports.distinct_patients_per_faculty(q).collect())
