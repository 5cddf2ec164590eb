"""Estimates stay inside their stated error bounds against exact answers."""

import datetime as dt

from encounter_analytics.operators import filter_aged_diagnosed, filter_date_range
from encounter_analytics.plans import approximate, reports
from encounter_analytics.sources import read_visits

from conftest import data_dir

AS_OF = dt.date(2024, 6, 15)


def _quarter(spark, scale):
    return filter_date_range(read_visits(spark, f"{data_dir(scale)}/visits.parquet"), "2024-01-01", "2024-03-31")


def test_distinct_patients_estimate(spark):
    for scale in ("odd", "sf0.01"):
        visits = _quarter(spark, scale)
        exact = {r.faculty: r.patients for r in reports.distinct_patients_per_faculty(visits).collect()}
        est = {r.faculty: r.patients_estimate for r in approximate.approx_distinct_patients_per_faculty(visits).collect()}
        assert est.keys() == exact.keys()
        for f, n in exact.items():
            assert abs(est[f] - n) <= (2 if n < 40 else 0.05 * n), (f, n, est[f])


def test_median_age_rank_error(spark):
    visits = _quarter(spark, "sf0.01")
    ages = {}
    for r in filter_aged_diagnosed(visits, AS_OF).select("diagnosis", "age").collect():
        ages.setdefault(r.diagnosis, []).append(r.age)
    for r in approximate.approx_median_age_by_diagnosis(visits, AS_OF).collect():
        values = sorted(ages[r.diagnosis])
        n = len(values)
        assert r.n == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_age]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= max(1, 0.01 * n)


def test_frequent_services(spark):
    visits = _quarter(spark, "sf0.01")
    exact = {r.service: r.total for r in reports.service_counts(visits, keep_empty=False).collect()}
    total = sum(exact.values())
    got = {r.service: r.total_estimate for r in approximate.frequent_services(visits).collect()}
    assert {s for s, n in exact.items() if n >= 0.01 * total} <= got.keys()
    assert all(exact[s] >= 0.005 * total and abs(got[s] - exact[s]) <= 0.005 * total for s in got)
