"""Scheduled jobs that maintain stored visit tables.

Every job first stores the visits it works on as a table of its own in a fresh folder, then changes that
table and returns it as a later reader would find it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from encounter_analytics.plans import landing_jobs, maintenance, migration
from encounter_analytics.plans.landing_jobs import landed_between, visits_by_landing_date
from encounter_analytics.plans.settings import AGE_AS_OF, REPORT_END, REPORT_START, table_path
from encounter_analytics.schemas import STORED_LINE_SCHEMA, VISIT_COLUMNS
from encounter_analytics.sources.landing import read_landing_lines
from encounter_analytics.sources.visits import read_visits, write_partitioned
from encounter_analytics.workspace import new_run_dir


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_visits(spark, table_path(tables_dir, "visits"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing_lines(spark, table_path(tables_dir, "landing_lines"))


def run_reingest_visit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the report quarter's days by a fresh ingest of the lines that landed on them."""
    target = new_run_dir(spark, "visits_repaired")
    write_partitioned(_visits(spark, tables_dir), target, mode="errorifexists")
    fresh = visits_by_landing_date(landed_between(_lines(spark, tables_dir), REPORT_START, REPORT_END))
    maintenance.reingest_visit_days(fresh, target, REPORT_START, REPORT_END)
    return read_visits(spark, target)


def run_refresh_daily_diagnosis_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily summary of all visits, then add the visits of the landed lines to it."""
    target = new_run_dir(spark, "diagnosis_summary")
    maintenance.write_daily_diagnosis_summary(_visits(spark, tables_dir), target)
    new_visits = visits_by_landing_date(_lines(spark, tables_dir), ["faculty", "diagnosis"])
    maintenance.refresh_daily_diagnosis_summary(new_visits, target)
    return spark.read.schema(maintenance.SUMMARY_SCHEMA).parquet(target).select(*maintenance.SUMMARY_KEYS, "patient_count")


def run_repair_shifted_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All visits, with shifted hospital, faculty and room put back."""
    return maintenance.repair_shifted_visits(_visits(spark, tables_dir))


def run_deidentify_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a copy of the visits without identities, keyed by a new random secret."""
    run = new_run_dir(spark, "visits_without_identities")
    spark.createDataFrame([(secrets.token_hex(32),)], "secret string").write.parquet(f"{run}-secret")
    copy = maintenance.deidentify_visits(_visits(spark, tables_dir), spark.read.parquet(f"{run}-secret"), AGE_AS_OF)
    write_partitioned(copy, run, mode="errorifexists")
    return spark.read.schema(copy.schema).parquet(run).select(*copy.columns)


def run_migrate_stored_text_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the visits of the old text files as a typed table, and damaged lines to a table beside it."""
    lines = spark.read.schema(STORED_LINE_SCHEMA).parquet(table_path(tables_dir, "stored_lines"))
    target = new_run_dir(spark, "migrated_visits")
    write_partitioned(migration.stored_visits(lines), target, mode="errorifexists")
    migration.unreadable_stored_lines(lines).write.mode("errorifexists").parquet(f"{target}-set-aside")
    return read_visits(spark, target)


# --- reference statements over ``visits``, ``landing_lines`` and ``stored_lines`` views ---

_COLUMNS = ", ".join(VISIT_COLUMNS)

REINGEST_VISIT_DAYS_SQL = f"""
WITH fresh AS (
  SELECT * FROM ({landing_jobs.BACKFILL_VISITS_BY_LANDING_DATE_SQL})
  WHERE make_date(year, month, day) BETWEEN DATE '{REPORT_START}' AND DATE '{REPORT_END}')
SELECT {_COLUMNS} FROM visits WHERE (year, month, day) NOT IN (SELECT (year, month, day) FROM fresh)
UNION ALL SELECT {_COLUMNS} FROM fresh"""

REFRESH_DAILY_DIAGNOSIS_SUMMARY_SQL = f"""
SELECT year, month, day, faculty, diagnosis, CAST(count(*) AS BIGINT) AS patient_count
FROM (SELECT year, month, day, faculty, diagnosis FROM visits
      UNION ALL SELECT year, month, day, faculty, diagnosis FROM ({landing_jobs.BACKFILL_VISITS_BY_LANDING_DATE_SQL}))
GROUP BY ALL"""

REPAIR_SHIFTED_VISITS_SQL = f"""
WITH complete AS (SELECT * FROM visits WHERE doctor_name IS NOT NULL AND room IS NOT NULL),
departments AS (
  SELECT DISTINCT faculty AS name FROM complete WHERE faculty IS NOT NULL
  EXCEPT SELECT hospital_name FROM complete),
marked AS (
  SELECT *, doctor_name IS NULL AND room IS NULL AND hospital_name IS NOT NULL
            AND hospital_name IN (SELECT name FROM departments) AS shifted
  FROM visits)
SELECT {_COLUMNS} FROM (
  SELECT * REPLACE (CASE WHEN shifted THEN faculty ELSE room END AS room,
                    CASE WHEN shifted THEN hospital_name ELSE faculty END AS faculty,
                    CASE WHEN NOT shifted THEN hospital_name END AS hospital_name)
  FROM marked)"""

_STORED_DATE = "'(^|/)year=0*([0-9]{1,4})/month=0*([0-9]{1,2})/day=0*([0-9]{1,2})/'"
_STORED_TEXTS = ", ".join(f"nullif(f[{i + 1}], '\\N') AS {c}" for i, c in enumerate(VISIT_COLUMNS[:14]))

MIGRATE_STORED_TEXT_VISITS_SQL = f"""
WITH l AS (
  SELECT string_split(line, chr(1)) AS f,
         try_cast(lpad(regexp_extract(source_file, {_STORED_DATE}, 2), 4, '0') || '-' ||
                  regexp_extract(source_file, {_STORED_DATE}, 3) || '-' ||
                  regexp_extract(source_file, {_STORED_DATE}, 4) AS DATE) AS d
  FROM stored_lines)
SELECT {_STORED_TEXTS},
       CASE WHEN f[15] = '\\N' THEN NULL WHEN f[15] = '' THEN []
            ELSE list_transform(string_split(f[15], chr(2)), lambda s: nullif(s, '\\N')) END AS services,
       CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day
FROM l WHERE len(f) = 15 AND d IS NOT NULL"""
