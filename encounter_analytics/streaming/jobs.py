"""Scheduled streaming jobs over the tables folder.

Each job watches its table's Parquet files (one file or a folder of them),
runs until every file present has been processed (an available-now trigger), and returns what
its sink holds afterwards. Sinks and checkpoints go to a fresh folder under the
session's checkpoint directory; rerunning a job on the same checkpoint would
only pick up files that arrived since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from encounter_analytics.plans.landing_jobs import flattened_lines_sql
from encounter_analytics.plans.settings import STREAM_INGEST_DATE, stream_table_path, table_path
from encounter_analytics.sources.landing import stream_landing_lines
from encounter_analytics.sources.visits import read_visits
from encounter_analytics.schemas import VISIT_COLUMNS, VISIT_SCHEMA
from encounter_analytics.streaming.aggregates import (
    lines_per_hour,
    patients_per_faculty_counts,
    service_counts_from_lines,
    start_update_log,
)
from encounter_analytics.streaming.ingest import ingest_stream, run_until_caught_up, visits_from_lines
from encounter_analytics.streaming.quarantine import quarantine_stream
from encounter_analytics.streaming.sinks import latest_rows
from encounter_analytics.streaming.tables import append_to_table, create_visit_table
from encounter_analytics.workspace import new_run_dir

# Lines landing more than this far behind the newest landing time seen are dropped.
LATE_LINE_TOLERANCE = "1 day"


def _line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_landing_lines(spark, stream_table_path(tables_dir, "landing_lines"))


def _visit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.readStream.schema(VISIT_SCHEMA).parquet(stream_table_path(tables_dir, "visits"))


def run_ingest_stream_to_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed lines into a partitioned visit table stamped with the fixed ingest date."""
    run = new_run_dir(spark, "ingest_stream")
    query = ingest_stream(_line_stream(spark, tables_dir), f"{run}/visits", f"{run}/checkpoint", STREAM_INGEST_DATE)
    run_until_caught_up(query)
    return read_visits(spark, f"{run}/visits")


def run_stream_append_to_named_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all visits under a new table name, stream the landed lines into it and read it by that name."""
    run, name = new_run_dir(spark, "named_table"), f"visits_{uuid.uuid4().hex}"
    create_visit_table(read_visits(spark, table_path(tables_dir, "visits")), name, f"{run}/visits")
    visits = visits_from_lines(_line_stream(spark, tables_dir), STREAM_INGEST_DATE)
    run_until_caught_up(append_to_table(visits, name, f"{run}/checkpoint"))
    return read_visits(spark, name)


def run_stream_ingest_by_batch_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed lines into a visit table, stamping each micro-batch with the date it is written."""
    run = new_run_dir(spark, "ingest_by_batch_date")
    run_until_caught_up(ingest_stream(_line_stream(spark, tables_dir), f"{run}/visits", f"{run}/checkpoint"))
    return read_visits(spark, f"{run}/visits")


def run_stream_quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed lines and divert those that cannot yield visits to a quarantine table."""
    run = new_run_dir(spark, "quarantine_stream")
    run_until_caught_up(quarantine_stream(_line_stream(spark, tables_dir), f"{run}/quarantine", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/quarantine")


def run_stream_patients_per_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running visit counts per faculty over the streamed visit table."""
    run = new_run_dir(spark, "faculty_counts_stream")
    aggregated = patients_per_faculty_counts(_visit_stream(spark, tables_dir))
    run_until_caught_up(start_update_log(aggregated, f"{run}/updates", f"{run}/checkpoint"))
    return latest_rows(spark, f"{run}/updates", ["faculty"])


def run_stream_lines_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and bad lines per landing hour over the streamed lines; nothing is dropped as late."""
    run = new_run_dir(spark, "lines_per_hour_stream")
    aggregated = lines_per_hour(_line_stream(spark, tables_dir))
    run_until_caught_up(start_update_log(aggregated, f"{run}/updates", f"{run}/checkpoint"))
    return latest_rows(spark, f"{run}/updates", ["window_start"])


def count_lines_but_late_ones(lines: DataFrame, run: str) -> DataFrame:
    """Lines per landing hour so far, dropping lines more than a day behind the newest seen.

    State and counts are kept under ``run``; calling it again goes on with what has arrived since.
    """
    aggregated = lines_per_hour(lines, late_after=LATE_LINE_TOLERANCE)
    run_until_caught_up(start_update_log(aggregated, f"{run}/updates", f"{run}/checkpoint"))
    return latest_rows(lines.sparkSession, f"{run}/updates", ["window_start"])


def run_stream_service_counts_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running service label counts computed straight from the streamed lines."""
    run = new_run_dir(spark, "service_counts_stream")
    aggregated = service_counts_from_lines(_line_stream(spark, tables_dir))
    run_until_caught_up(start_update_log(aggregated, f"{run}/updates", f"{run}/checkpoint"))
    return latest_rows(spark, f"{run}/updates", ["service"])


# --- reference statements over ``visits`` and ``landing_lines`` views -------------------

STREAM_PATIENTS_PER_FACULTY_SQL = """
SELECT faculty, CAST(count(*) AS BIGINT) AS patient_count FROM visits WHERE faculty IS NOT NULL GROUP BY faculty"""

INGEST_STREAM_TO_VISITS_SQL = flattened_lines_sql(f"DATE '{STREAM_INGEST_DATE}'")

STREAM_APPEND_TO_NAMED_TABLE_SQL = f"""
SELECT {", ".join(VISIT_COLUMNS)} FROM visits UNION ALL SELECT * FROM ({INGEST_STREAM_TO_VISITS_SQL})"""

_IS_OBJECT = "(CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END)"

STREAM_SERVICE_COUNTS_FROM_LANDING_SQL = f"""
WITH good AS (
  SELECT body FROM (SELECT body FROM landing_lines WHERE {_IS_OBJECT})
  WHERE json_type(body, '$.transactions.entry') = 'ARRAY'),
bundles AS (SELECT unnest(CAST(json_extract(body, '$.transactions.entry') AS JSON[])) AS bundle FROM good),
entries AS (
  SELECT row_number() OVER () AS bundle_no, bundle,
         CASE WHEN json_type(bundle, '$.entry') = 'ARRAY'
              THEN CAST(json_extract(bundle, '$.entry') AS JSON[]) END AS items
  FROM bundles),
labels AS (
  SELECT bundle_no,
         list_transform(
           list_filter(
             list_transform(
               list_filter(items, lambda e: json_type(e, '$.resource.code') IS NOT NULL
                                            AND json_type(e, '$.resource.code') <> 'NULL'),
               lambda e: json_extract_string(e, '$.resource.code.coding[0].display')),
             lambda d: d IS NOT NULL),
           lambda d: replace(d, '"', '')) AS l
  FROM entries WHERE items IS NOT NULL)
SELECT service, CAST(count(*) AS BIGINT) AS total
FROM (SELECT unnest(CASE WHEN len(l) = 0 THEN [''] ELSE l END) AS service FROM labels)
GROUP BY service"""

STREAM_LINES_PER_HOUR_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', landed_at))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', landed_at)) + INTERVAL 1 HOUR) AS window_end,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE NOT (CASE WHEN coalesce(json_valid(body), false)
                                 THEN json_type(body) = 'OBJECT' ELSE false END)) AS BIGINT)
         AS bad_lines
FROM landing_lines GROUP BY 1, 2"""
