"""Data-quality reports against brute-force pandas computations on the odd tables."""

import datetime as dt

import pandas as pd

from encounter_analytics.plans import quality
from encounter_analytics.plans.visit_jobs import run_dedupe_replayed_visits
from encounter_analytics.sources import read_visits
from encounter_analytics.schemas import VISIT_COLUMNS, VISIT_SCHEMA

from conftest import data_dir

AS_OF = dt.date(2024, 6, 15)


def _visits(spark):
    return read_visits(spark, f"{data_dir('odd')}/visits.parquet")


def _pandas():
    return pd.read_parquet(f"{data_dir('odd')}/visits.parquet")


def _row_key(row):
    return tuple(tuple(v) if isinstance(v, (list, tuple)) or hasattr(v, "tolist") else (None if pd.isna(v) else v)
                 for v in row)


def test_null_profile(spark):
    pdf = _pandas()
    got = {r.column_name: (r.null_count, r.empty_count, r.rows) for r in quality.visit_null_profile(_visits(spark)).collect()}
    assert list(got) == VISIT_COLUMNS
    for c in VISIT_COLUMNS:
        col = pdf[c]
        if c == "services":
            empty = int(col.map(lambda v: v is not None and len(v) == 0).sum())
        elif c in ("year", "month", "day"):
            empty = 0
        else:
            empty = int((col == "").sum())
        assert got[c] == (int(col.isna().sum()), empty, len(pdf)), c


def test_duplicates_and_dedupe(spark):
    pdf = _pandas()
    keys = [_row_key(r) for r in pdf[VISIT_COLUMNS].itertuples(index=False)]
    counts = pd.Series(keys).value_counts()
    expected = {k: int(n) for k, n in counts.items() if n >= 2}
    got = {_row_key(tuple(r)[:-1]): r.copies for r in quality.duplicate_visit_rows(_visits(spark)).collect()}
    assert got == expected
    deduped = run_dedupe_replayed_visits(spark, data_dir("odd"))
    assert sorted(map(repr, (_row_key(tuple(r)) for r in deduped.select(*VISIT_COLUMNS).collect()))) == sorted(
        map(repr, set(keys))
    )


def test_birth_date_ages_cover_each_text_once(spark):
    rows = quality.birth_date_ages(_visits(spark), AS_OF).collect()
    texts = [r.birth_date for r in rows]
    assert len(texts) == len(set(texts)) == _pandas()["birth_date"].dropna().nunique()
    for r in rows:
        assert (r.age is None) == (r.birth is None) == (r.band is None)
    unparsed = {r.birth_date for r in quality.unparsed_birth_dates(_visits(spark), AS_OF).collect()}
    assert unparsed - {None} == {r.birth_date for r in rows if r.age is None}


def test_histogram_sums_to_rows(spark):
    hist = quality.services_per_visit_histogram(_visits(spark)).collect()
    assert sum(r.visits for r in hist) == len(_pandas())


def test_distinct_rows_are_exact(spark):
    keys = {_row_key(r) for r in _pandas()[VISIT_COLUMNS].itertuples(index=False)}
    distinct = quality.distinct_visit_rows(_visits(spark)).collect()
    assert sorted(map(repr, (_row_key(tuple(r)) for r in distinct))) == sorted(map(repr, keys))


def test_only_rows_with_copies_are_compared_whole(spark):
    # Made-up visits: 50 that differ in one column only, one of them stored three times.
    def visit(name):
        return tuple({"patient_name": name, "services": ["X-ray", None], "year": 2024, "month": 1, "day": 2}.get(c) for c in VISIT_COLUMNS)

    names = [None, *map(str, range(49))]
    visits = spark.createDataFrame([visit(n) for n in [*names, "7", "7"]], VISIT_SCHEMA)
    single, repeated = quality.split_by_copies(visits)
    assert sorted(r.patient_name or "" for r in single.collect()) == sorted(n or "" for n in names if n != "7")
    assert [r.patient_name for r in repeated.collect()] == ["7"] * 3
    assert [(r.patient_name, r.copies) for r in quality.duplicate_visit_rows(visits).collect()] == [("7", 3)]
    assert sorted(map(repr, quality.distinct_visit_rows(visits).collect())) == sorted(map(repr, visits.distinct().collect()))
