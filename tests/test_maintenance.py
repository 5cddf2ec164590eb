"""Jobs that change stored visit tables touch only what they should, and can be repeated."""

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import pytest

from encounter_analytics.plans import maintenance, migration
from encounter_analytics.schemas import VISIT_COLUMNS, VISIT_SCHEMA
from encounter_analytics.sources import read_visits, write_partitioned
from encounter_analytics.streaming import append_to_table, create_visit_table, run_until_caught_up, store_batch


def visit(day, **values):
    """An invented visit of a day in January 2024."""
    row = {"year": 2024, "month": 1, "day": day, **values}
    return tuple(row.get(c) for c in VISIT_COLUMNS)


def rows(df):
    return Counter(repr(tuple(r)) for r in df.select(*VISIT_COLUMNS).collect())


def files(folder):
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in Path(folder).rglob("part-*")}


@pytest.fixture
def frame(spark):
    return lambda *visits: spark.createDataFrame(list(visits), VISIT_SCHEMA)


def test_only_days_with_fresh_visits_are_replaced(spark, frame, scratch):
    target = f"{scratch}/visits"
    write_partitioned(frame(visit(1, id="a"), visit(2, id="b"), visit(2, id="b"), visit(3, id="c")), target)
    before = files(target)
    fresh = frame(visit(2, id="x"), visit(2, id="x"), visit(5, id="y"), visit(9, id="outside"))
    for _ in range(2):
        maintenance.reingest_visit_days(fresh, target, "2024-01-01", "2024-01-05")
        expected = frame(visit(1, id="a"), visit(2, id="x"), visit(2, id="x"), visit(3, id="c"), visit(5, id="y"))
        assert rows(read_visits(spark, target)) == rows(expected)
    after = files(target)
    assert {f for f in before if after.get(f) == before[f]} == {f for f in before if "day=2/" not in f}


def test_summary_refresh_equals_a_recount_and_leaves_other_days_alone(spark, frame, scratch):
    target = f"{scratch}/summary"
    old = frame(visit(1, faculty="A"), visit(1, faculty="A"), visit(2, faculty=None, diagnosis=""), visit(3, faculty="B"))
    new = frame(visit(2, diagnosis=""), visit(2, faculty="A", diagnosis="x"), visit(4))
    maintenance.write_daily_diagnosis_summary(old, target)
    before = files(target)
    maintenance.refresh_daily_diagnosis_summary(new, target)
    stored = spark.read.schema(maintenance.SUMMARY_SCHEMA).parquet(target).select(*maintenance.SUMMARY_KEYS, "patient_count")
    recount = maintenance.daily_diagnosis_summary(old.union(new))
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, recount.collect()))
    after = files(target)
    assert all(after[f] == before[f] for f in before if "day=2/" not in f)


def test_repaired_visits_need_no_second_repair(frame):
    complete = visit(1, doctor_name="Dr A", hospital_name="General", faculty="Cardiology", room="R1")
    both = visit(1, doctor_name="Dr A", hospital_name="Mixed", faculty="Mixed", room="R1")
    shifted, no_room = visit(1, hospital_name="Cardiology", faculty="R2"), visit(1, hospital_name="Cardiology")
    kept = [visit(1, hospital_name="General", faculty="R2"), visit(1, hospital_name="Mixed"), visit(1), both]
    once = maintenance.repair_shifted_visits(frame(complete, shifted, shifted, no_room, *kept))
    right = visit(1, faculty="Cardiology", room="R2")
    assert rows(once) == rows(frame(complete, right, right, visit(1, faculty="Cardiology"), *kept))
    assert rows(maintenance.repair_shifted_visits(once)) == rows(once)


def test_patient_keys_depend_on_the_secret(spark, frame):
    visits = frame(visit(1, patient_id="P1", birth_date="1980"), visit(2, patient_id="P1"), visit(2, patient_id="p1 "), visit(3))
    # Made-up secrets.
    one, other = (spark.createDataFrame([(s,)], "secret string") for s in ("first", "second"))
    copy = maintenance.deidentify_visits(visits, one, dt.date(2024, 6, 15))
    keys = [r.patient_key for r in copy.orderBy("day", "patient_key").collect()]
    assert len(set(keys)) == 3 and keys.count(None) == 1 and [r.age for r in copy.where("age is not null").collect()] == [44]
    again = {r.patient_key for r in maintenance.deidentify_visits(visits, one, dt.date(2024, 6, 15)).collect()}
    others = {r.patient_key for r in maintenance.deidentify_visits(visits, other, dt.date(2024, 6, 15)).collect()}
    assert again == set(keys) and others & again == {None}
    assert "first" not in copy._jdf.queryExecution().toString()
    with pytest.raises(Exception, match="no secret"):
        maintenance.deidentify_visits(visits, one.where("false"), dt.date(2024, 6, 15)).collect()


def test_a_repeated_batch_adds_nothing_to_the_named_table(spark, frame, scratch):
    name = "visits_" + os.path.basename(scratch).replace("-", "_")
    old, new = frame(visit(1, id="old"), visit(1, id="old")), frame(visit(1, id="new"), visit(1, id="new"), visit(2))
    create_visit_table(old, name, f"{scratch}/table")
    for _ in range(2):
        store_batch(new, name, "stream-0")
        assert rows(read_visits(spark, name)) == rows(old.union(new))
    store_batch(new, name, "stream-1")
    assert rows(read_visits(spark, name)) == rows(old.union(new).union(new))

    # A stream that stops, gets more files and goes on; then a new stream over the same files.
    new.write.parquet(f"{scratch}/landed")
    stream = spark.readStream.schema(VISIT_SCHEMA).parquet(f"{scratch}/landed")
    run_until_caught_up(append_to_table(stream, name, f"{scratch}/one"))
    old.write.mode("append").parquet(f"{scratch}/landed")
    run_until_caught_up(append_to_table(stream, name, f"{scratch}/one"))
    run_until_caught_up(append_to_table(stream, name, f"{scratch}/two"))
    assert rows(read_visits(spark, name)) == Counter({k: n * f for part, f in ((old, 3), (new, 4)) for k, n in rows(part).items()})
    assert {r.batch[-2:] for r in spark.table(name).select("batch").collect()} == {"al", "-0", "-1"}


def test_every_stored_line_becomes_a_visit_or_is_set_aside(spark):
    # Made-up stored lines: good ones, one with a field too many, one cut off, and bad paths.
    good = "\x01".join(["m1", "\\N", "P1", "", " ", "\\n", *["x"] * 8, "a\x02\\N\x02\x02b"])
    path = "old/year=2024/month=05/day=7/part-0"
    lines = [(1, path, good), (2, path, good), (3, path, good + "\x01"), (4, path, good[:9]), (5, "year=2024/month=2/day=30/p", good),
             (6, "year=2024/part/month=2/day=3/p", good), (7, path, good[: good.rindex("\x01") + 1]), (8, "", good)]
    stored = spark.createDataFrame(lines, "line_id long, source_file string, line string")
    got = migration.stored_visits(stored).collect()
    assert sorted(repr(r.services) for r in got) == ["['a', None, '', 'b']", "['a', None, '', 'b']", "[]"]
    assert {(r.subscriber_id, r.medical_record, r.patient_name, r.gender, r.year, r.month, r.day) for r in got} == {
        (None, "", " ", "\\n", 2024, 5, 7)
    }
    aside = migration.unreadable_stored_lines(stored)
    assert sorted(map(tuple, aside.collect())) == [lines[i] for i in (2, 3, 4, 5, 7)]
