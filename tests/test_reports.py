"""Golden results of the standing reports on nine hand-made visits (all values invented)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encounter_analytics.operators import filter_date_range
from encounter_analytics.plans import reports
from encounter_analytics.schemas import VISIT_COLUMNS, VISIT_SCHEMA

AS_OF = dt.date(2024, 6, 15)

# id, date, gender, birth_date, doctor, faculty, room, diagnosis, services
GOLDEN = [
    ("v1", "2023-12-30", "male", "1980", "Dr A", "Cardiology", "R1", "Hypertension", ["ECG"]),
    ("v2", "2023-12-31", "male", "1980", "Dr A", "Cardiology", "R1", "Hypertension", ["ECG", "Blood test"]),
    ("v3", "2024-01-01", "female", "15-06-1964", "Dr A", "Cardiology", "R1", "Hypertension", ["ECG", "ECG"]),
    ("v4", "2024-01-09", "female", "16-06-2006", "Dr B", "Cardiology", "R2", "Arrhythmia", []),
    ("v5", "2024-01-10", "male", "7", "Dr B", "Pediatrics", "R3", "Flu", ["X-ray"]),
    ("v6", "2024-01-31", None, "1990-05-17", None, "Pediatrics", "R3", "Asthma", ["X-ray"]),
    ("v7", "2024-02-01", "male", "1980", "Dr A", None, None, "Flu", ["Blood test"]),
    ("v8", "2024-02-01", "other", "18", "Dr C", "Surgery", "R4", None, None),
    ("v9", "2024-02-02", "female", "1950", "Dr C", "Surgery", "R4", "Fracture", ["X-ray"]),
]


@pytest.fixture(scope="module")
def visits(spark):
    rows = []
    for vid, day, gender, birth, doctor, faculty, room, diagnosis, services in GOLDEN:
        d = dt.date.fromisoformat(day)
        row = dict.fromkeys(VISIT_COLUMNS)
        row.update(id=vid, gender=gender, birth_date=birth, doctor_name=doctor, faculty=faculty, room=room,
                   diagnosis=diagnosis, services=services, year=d.year, month=d.month, day=d.day)
        rows.append(tuple(row[c] for c in VISIT_COLUMNS))
    return spark.createDataFrame(rows, VISIT_SCHEMA)


@pytest.fixture(scope="module")
def in_range(visits):
    return filter_date_range(visits, "2023-12-31", "2024-02-01")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_range_filter(visits, in_range):
    assert sorted(r.id for r in in_range.collect()) == ["v2", "v3", "v4", "v5", "v6", "v7", "v8"]
    assert sorted(r.id for r in filter_date_range(visits, "2024-02-01", "2024-02-01").collect()) == ["v7", "v8"]
    assert sorted(r.id for r in filter_date_range(visits, "2024-1-9", "2024-1-10").collect()) == ["v4", "v5"]
    with pytest.raises(ValueError):
        filter_date_range(visits, "2024-02-02", "2024-02-01")


def test_counts(in_range):
    assert reports.total_patients(in_range).first().total_patients == 7
    assert rows(reports.patients_per_doctor(in_range)) == [("Dr A", 3), ("Dr B", 2), ("Dr C", 1)]
    assert rows(reports.patients_per_faculty(in_range)) == [("Cardiology", 3), ("Pediatrics", 2), ("Surgery", 1)]


def test_disease_rate(in_range):
    got = {(r.faculty, r.diagnosis): (r.patient_count, r.total_patients, r.disease_rate)
           for r in reports.disease_rate_per_faculty(in_range).collect()}
    assert got == {
        ("Cardiology", "Hypertension"): (2, 3, 2 / 3), ("Cardiology", "Arrhythmia"): (1, 3, 1 / 3),
        ("Pediatrics", "Asthma"): (1, 2, 0.5), ("Pediatrics", "Flu"): (1, 2, 0.5), ("Surgery", None): (1, 1, 1.0),
    }


def test_most_common_disease_breaks_ties_by_smallest(in_range):
    assert rows(reports.most_common_disease(in_range)) == [
        ("Cardiology", "Hypertension", 2), ("Pediatrics", "Asthma", 1), ("Surgery", None, 1)
    ]


def test_ages(in_range):
    assert tuple(reports.age_band_counts(in_range, AS_OF).first()) == (2, 3, 1)
    assert rows(reports.average_age_by_diagnosis(in_range, AS_OF)) == [
        ("Arrhythmia", 17), ("Flu", 25), ("Hypertension", 52)
    ]


def test_services(in_range):
    assert rows(reports.service_counts(in_range)) == [("", 1), ("Blood test", 2), ("ECG", 3), ("X-ray", 2)]
    assert rows(reports.service_counts(in_range, keep_empty=False)) == [("Blood test", 2), ("ECG", 3), ("X-ray", 2)]
    assert rows(reports.services_per_room(in_range)) == [("R1", 4), ("R2", 1), ("R3", 2), ("R4", 1)]
    assert rows(reports.services_per_room(in_range, keep_empty=False)) == [("R1", 4), ("R2", 0), ("R3", 2), ("R4", 0)]


def test_gender_pivot(in_range):
    pivot = reports.service_gender_pivot(in_range)
    # v8 ('other') lists no services, so it gives no column.
    assert pivot.columns == ["service", "gender_female", "gender_male"]
    assert rows(pivot) == [("", 1, 0), ("Blood test", 0, 2), ("ECG", 2, 1), ("X-ray", 0, 1)]
    fixed = reports.service_gender_pivot(in_range, genders=["female", "male"], keep_empty=False)
    assert rows(fixed) == [("Blood test", 0, 2), ("ECG", 2, 1), ("X-ray", 0, 1)]


def test_gender_pivot_keeps_case_variants_apart(spark, scratch):
    df = spark.createDataFrame([("a", "male"), ("a", "Male"), ("b", "male")], "service string, gender string")
    visits = df.select(F.array("service").alias("services"), "gender")
    pivot = reports.service_gender_pivot(visits)
    assert pivot.columns == ["service", "gender_Male", "gender_male_2"]
    assert rows(pivot) == [("a", 1, 1), ("b", 0, 1)]
    pivot.write.parquet(f"{scratch}/pivot")
    assert rows(spark.read.parquet(f"{scratch}/pivot")) == [("a", 1, 1), ("b", 0, 1)]


def test_empty_range(visits):
    empty = filter_date_range(visits, "2030-01-01", "2030-12-31")
    assert reports.total_patients(empty).first().total_patients == 0
    assert tuple(reports.age_band_counts(empty, AS_OF).first()) == (0, 0, 0)
    for report in (reports.patients_per_doctor, reports.disease_rate_per_faculty, reports.most_common_disease,
                   reports.service_counts, reports.services_per_room):
        assert report(empty).count() == 0


def test_invariants(in_range):
    rates = reports.disease_rate_per_faculty(in_range)
    sums = {r.faculty: r.s for r in rates.groupBy("faculty").agg(F.sum("disease_rate").alias("s")).collect()}
    assert all(abs(s - 1) < 1e-12 for s in sums.values())
    totals = reports.faculty_totals(reports.faculty_diagnosis_counts(in_range))
    assert rows(totals) == rows(reports.patients_per_faculty(in_range))
    top = set(rows(reports.most_common_disease(in_range)))
    assert top <= set(rows(reports.faculty_diagnosis_counts(in_range)))


def test_attach_faculty_totals_and_sorted_report(in_range):
    counts = reports.faculty_diagnosis_counts(in_range)
    attached = reports.attach_faculty_totals(counts)
    assert {(r.faculty, r.diagnosis, r.patient_count, r.total_patients) for r in attached.collect()} == {
        ("Cardiology", "Hypertension", 2, 3), ("Cardiology", "Arrhythmia", 1, 3),
        ("Pediatrics", "Asthma", 1, 2), ("Pediatrics", "Flu", 1, 2), ("Surgery", None, 1, 1),
    }
    ordered = reports.sorted_report(reports.faculty_diagnosis_counts(in_range), "faculty", "diagnosis").collect()
    assert [(r.faculty, r.diagnosis) for r in ordered] == [
        ("Cardiology", "Arrhythmia"), ("Cardiology", "Hypertension"), ("Pediatrics", "Asthma"),
        ("Pediatrics", "Flu"), ("Surgery", None), (None, "Flu"),
    ]


def test_gender_pivot_takes_any_gender_text(spark):
    # Made-up gender values with characters that mean something in column names.
    rows = [("f.m", ["ECG"]), ("a`b", ["ECG", "ECG"]), ("F.M", ["X-ray"])]
    visits = spark.createDataFrame(rows, "gender string, services array<string>")
    got = reports.service_gender_pivot(visits)
    assert {tuple(r) for r in got.collect()} == {("ECG", 0, 2, 1), ("X-ray", 1, 0, 0)}
    assert got.columns == ["service", "gender_F.M", "gender_a`b", "gender_f.m_2"]
