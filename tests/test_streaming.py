"""Streaming ingest and running aggregates: restarts, replays and late data."""

import datetime as dt
import os

from encounter_analytics.plans.landing_jobs import visits_by_landing_date
from encounter_analytics.schemas import LANDING_LINE_SCHEMA, VISIT_COLUMNS, VISIT_SCHEMA
from encounter_analytics.sources import read_visits, stream_landed_text, stream_landing_lines
from encounter_analytics.streaming import (
    ingest_stream,
    latest_rows,
    lines_per_hour,
    patients_per_faculty_counts,
    run_until_caught_up,
    start_update_log,
)

from collections import Counter

from encounter_analytics.operators import lines_to_visits
from encounter_analytics.plans import reports
from encounter_analytics.plans.landing_jobs import run_backfill_visits_by_landing_date
from encounter_analytics.streaming import jobs

from conftest import data_dir
from test_flatten import MESSAGES, brute_force_visits

INGEST = dt.date(2024, 6, 15)


def _land(folder, name, lines):
    with open(f"{folder}/{name}.tmp", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    # Files are moved into place whole, as a landing process would.
    os.replace(f"{folder}/{name}.tmp", f"{folder}/{name}")


def test_restart_reads_only_new_files(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    target, checkpoint = f"{scratch}/visits", f"{scratch}/checkpoint"

    def run():
        run_until_caught_up(ingest_stream(stream_landed_text(spark, landing), target, checkpoint, INGEST))
        return read_visits(spark, target)

    _land(landing, "a.jsonl", MESSAGES)
    assert run().count() == 5
    assert run().count() == 5
    _land(landing, "b.jsonl", [MESSAGES[0]])
    visits = run()
    assert visits.count() == 7
    assert {tuple(r) for r in visits.select("year", "month", "day").distinct().collect()} == {(2024, 6, 15)}


def _lines_frame(spark, rows):
    return spark.createDataFrame(rows, LANDING_LINE_SCHEMA)


def test_stream_equals_batch(spark, scratch):
    stamp = dt.datetime(2024, 1, 2, 3, 4, tzinfo=dt.timezone.utc)
    rows = [(i, "landing/2024/01/02/f.jsonl", i + 1, stamp, b) for i, b in enumerate(MESSAGES)]
    _lines_frame(spark, rows).write.parquet(f"{scratch}/lines")
    target, checkpoint = f"{scratch}/visits", f"{scratch}/checkpoint"
    run_until_caught_up(ingest_stream(stream_landing_lines(spark, f"{scratch}/lines"), target, checkpoint, INGEST))
    streamed = read_visits(spark, target).drop("year", "month", "day")
    batch = visits_by_landing_date(_lines_frame(spark, rows)).drop("year", "month", "day")
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))


def test_running_counts_survive_restart(spark, scratch):
    folder = f"{scratch}/visits_in"
    os.makedirs(folder)
    base = dict.fromkeys(VISIT_COLUMNS)

    def land(name, faculties):
        rows = [tuple({**base, "faculty": f, "year": 2024, "month": 1, "day": 1}[c] for c in VISIT_COLUMNS) for f in faculties]
        spark.createDataFrame(rows, VISIT_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")

    def run():
        stream = spark.readStream.schema(VISIT_SCHEMA).parquet(f"{folder}/*")
        run_until_caught_up(
            start_update_log(patients_per_faculty_counts(stream), f"{scratch}/updates", f"{scratch}/checkpoint")
        )
        return {r.faculty: r.patient_count for r in latest_rows(spark, f"{scratch}/updates", ["faculty"]).collect()}

    land("p1", ["A", "A", "B", None])
    assert run() == {"A": 2, "B": 1}
    land("p2", ["A", "C", "c"])
    assert run() == {"A": 3, "B": 1, "C": 1, "c": 1}


def test_watermark_drops_lines_a_day_behind(spark, scratch):
    folder = f"{scratch}/lines"
    os.makedirs(folder)
    t = lambda d, h: dt.datetime(2024, 1, d, h, 30, tzinfo=dt.timezone.utc)
    # Made-up landing lines for the test ("bad" is a deliberately malformed body).
    # Spark drops late rows by the watermark of the previous micro-batch, so the
    # newest time seen in the first batch governs the third.
    batches = [
        [(1, "f", 1, t(1, 10), "{}"), (2, "f", 2, t(3, 12), "{}")],
        [(5, "f", 5, t(3, 13), "{}")],
        # Landed two days behind the newest line seen: dropped. Within the day: kept.
        [(3, "f", 3, t(1, 11), "bad"), (4, "f", 4, t(3, 1), "{}")],
    ]

    def run(late_after):
        agg = lines_per_hour(stream_landing_lines(spark, folder, max_files_per_trigger=1), late_after=late_after)
        run_until_caught_up(start_update_log(agg, f"{scratch}/u{late_after}", f"{scratch}/c{late_after}"))
        return {(r.window_start, r.lines, r.bad_lines) for r in latest_rows(spark, f"{scratch}/u{late_after}", ["window_start"]).collect()}

    for i, rows in enumerate(batches):
        _lines_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/b{i}")
    # Each landing is its own file so that the stream sees them in two micro-batches.
    for i in range(len(batches)):
        src = f"{folder}/b{i}"
        part = [p for p in os.listdir(src) if p.endswith(".parquet")][0]
        os.replace(f"{src}/{part}", f"{folder}/part-{i}.parquet")
    hour = lambda d, h: dt.datetime(2024, 1, d, h)
    kept = run("1 day")
    assert kept == {(hour(1, 10), 1, 0), (hour(3, 12), 1, 0), (hour(3, 13), 1, 0), (hour(3, 1), 1, 0)}
    assert run(None) == kept | {(hour(1, 11), 1, 1)}


def test_stream_jobs_equal_batch_on_the_odd_tables(spark):
    folder = data_dir("odd")
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    batch = {r.service: r.total for r in reports.service_counts(lines_to_visits(lines)).collect()}
    streamed = {r.service: r.total for r in jobs.run_stream_service_counts_from_landing(spark, folder).collect()}
    assert streamed == batch

    ingested = jobs.run_ingest_stream_to_visits(spark, folder)
    backfilled = run_backfill_visits_by_landing_date(spark, folder)
    data = [c for c in VISIT_COLUMNS if c not in ("year", "month", "day")]
    assert Counter(map(repr, ingested.select(*data).collect())) == Counter(map(repr, backfilled.select(*data).collect()))
    assert {tuple(r) for r in ingested.select("year", "month", "day").distinct().collect()} == {(2024, 6, 15)}

    # Each backfilled row carries the UTC date on which its line landed.
    expected_days = Counter()
    for r in lines.select("landed_at", "body").collect():
        n = len(brute_force_visits(r.body))
        if n:
            d = r.landed_at.astimezone(dt.timezone.utc) if r.landed_at.tzinfo else r.landed_at
            expected_days[(d.year, d.month, d.day)] += n
    got_days = Counter({tuple(r[:3]): r[3] for r in backfilled.groupBy("year", "month", "day").count().collect()})
    assert got_days == expected_days


def test_stream_jobs_accept_a_folder_table(spark, scratch):
    src = data_dir("sf0.001")
    folder = f"{scratch}/tables"
    spark.read.parquet(f"{src}/landing_lines.parquet").repartition(3).write.parquet(f"{folder}/landing_lines.parquet")
    spark.read.parquet(f"{src}/visits.parquet").repartition(2).write.parquet(f"{folder}/visits.parquet")
    assert jobs.run_stream_lines_per_hour(spark, folder).agg({"lines": "sum"}).first()[0] == 236
    counts = jobs.run_stream_patients_per_faculty(spark, folder)
    assert counts.agg({"patient_count": "sum"}).first()[0] == (
        spark.read.parquet(f"{src}/visits.parquet").where("faculty IS NOT NULL").count()
    )


def test_end_to_end_rate_equals_rate_on_backfilled_table(spark):
    from encounter_analytics.operators import filter_date_range
    from encounter_analytics.plans.landing_jobs import run_ingest_then_disease_rate

    folder = data_dir("odd")
    backfilled = filter_date_range(run_backfill_visits_by_landing_date(spark, folder), "2024-01-01", "2024-03-31")
    expected = reports.disease_rate_per_faculty(backfilled).collect()
    got = run_ingest_then_disease_rate(spark, folder).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
