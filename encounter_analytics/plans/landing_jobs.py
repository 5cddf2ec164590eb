"""Scheduled jobs over the landed message lines (``landing_lines.parquet``).

Batch ingest (backfill), quarantine of bad lines, bundle and file audits, and an
end-to-end report straight from the landed lines. Jobs that write tables put
them in a fresh folder under the session's checkpoint directory and return
them read back, so the result is what a downstream reader would see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encounter_analytics.operators.bundles import lines_to_visits, stamp_landing_date
from encounter_analytics.operators.filters import filter_date_range
from encounter_analytics.plans import landing_checks, reports
from encounter_analytics.plans.settings import REPORT_END, REPORT_START, table_path
from encounter_analytics.schemas import PARTITION_COLUMNS, VISIT_COLUMNS
from encounter_analytics.sources.landing import read_landing_lines
from encounter_analytics.sources.visits import read_visits, write_partitioned
from encounter_analytics.workspace import new_run_dir


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landing_lines(spark, table_path(tables_dir, "landing_lines"))


def visits_by_landing_date(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Visit rows flattened from lines, stamped with the UTC date each line landed.

    ``columns`` restricts the data columns produced (and parsed); all by default.
    """
    flat = lines_to_visits(lines.select("landed_at", "body"), keep=["landed_at"], columns=columns)
    return stamp_landing_date(flat).select(*[c for c in VISIT_COLUMNS if c in flat.columns or c in PARTITION_COLUMNS])


def landed_between(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Lines that landed on UTC dates ``[start, end]``, as a timestamp range the scan can push down."""
    lo = dt.datetime.combine(start, dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return lines.where((F.col("landed_at") >= F.lit(lo)) & (F.col("landed_at") < F.lit(hi)))


def run_backfill_visits_by_landing_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-ingest every landed line into a new visit table partitioned by landing date."""
    target = new_run_dir(spark, "visits_backfill")
    write_partitioned(visits_by_landing_date(_lines(spark, tables_dir)), target, mode="errorifexists")
    return read_visits(spark, target)


def run_ingest_then_disease_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease rates per faculty for the report window, straight from the landed lines.

    Lines are first restricted to those landing in the window (a pushed-down
    timestamp filter), so only they are parsed.
    """
    lines = landed_between(_lines(spark, tables_dir), REPORT_START, REPORT_END)
    visits = filter_date_range(visits_by_landing_date(lines, ["faculty", "diagnosis"]), REPORT_START, REPORT_END)
    return reports.disease_rate_per_faculty(visits)


def run_quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines that cannot yield visits, with their reason, to a quarantine table."""
    target = new_run_dir(spark, "quarantine")
    landing_checks.quarantine_malformed_lines(_lines(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def run_explode_message_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per bundle of every landed message, with its size."""
    return landing_checks.explode_message_bundles(_lines(spark, tables_dir))


def run_landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, landings, bad lines and lateness."""
    return landing_checks.landing_file_audit(_lines(spark, tables_dir))


def run_resent_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids that arrived on more than one landed line."""
    return landing_checks.resent_message_ids(_lines(spark, tables_dir))


def run_infer_message_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message schema inferred from all landed lines, beside the declared one."""
    return landing_checks.infer_message_schema(_lines(spark, tables_dir))


def run_message_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the message feed really sends, of which type, how often and since when."""
    return landing_checks.message_field_profile(_lines(spark, tables_dir))


# --- reference statements over a ``landing_lines`` view -------------------------

_IS_OBJECT = "(CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END)"
_HAS_BUNDLES = (
    "(CASE WHEN coalesce(json_valid(body), false) THEN coalesce(json_type(body, '$.transactions.entry') = 'ARRAY' "
    "AND json_array_length(body, '$.transactions.entry') > 0, false) ELSE false END)"
)

QUARANTINE_MALFORMED_LINES_SQL = f"""
SELECT line_id, source_file, line_no,
       CASE WHEN NOT {_IS_OBJECT} THEN 'not_json_object' ELSE 'no_bundles' END AS reason, body
FROM landing_lines WHERE NOT {_IS_OBJECT} OR NOT {_HAS_BUNDLES}"""

EXPLODE_MESSAGE_BUNDLES_SQL = f"""
WITH good AS (
  SELECT line_id, body,
         CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id')
              WHEN json_type(body, '$.id') IN ('NULL') THEN NULL
              ELSE CAST(json_extract(body, '$.id') AS VARCHAR) END AS id,
         json_array_length(body, '$.transactions.entry') AS n
  FROM (SELECT * FROM landing_lines WHERE {_IS_OBJECT}) WHERE {_HAS_BUNDLES}),
b AS (SELECT line_id, id, body, unnest(range(CAST(n AS BIGINT))) AS i FROM good)
SELECT line_id, CAST(i AS INT) AS bundle_index, id,
       CASE WHEN json_type(body, '$.transactions.entry[' || i || '].entry') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.transactions.entry[' || i || '].entry') AS INT) END AS n_resources
FROM b"""

LANDING_FILE_AUDIT_SQL = f"""
WITH f AS (
  SELECT source_file, CAST(count(*) AS BIGINT) AS lines,
         CAST(count(*) FILTER (WHERE line_no = 1) AS BIGINT) AS landings,
         CAST(count(*) FILTER (WHERE NOT {_IS_OBJECT}) AS BIGINT) AS bad_lines,
         min(landed_at) AS first_landed_at
  FROM landing_lines GROUP BY source_file),
d AS (SELECT *, TRY_CAST(regexp_extract(source_file, '(^|/)([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})(/|$)', 2) || '-' ||
                 regexp_extract(source_file, '(^|/)([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})(/|$)', 3) || '-' ||
                 regexp_extract(source_file, '(^|/)([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})(/|$)', 4) AS DATE) AS folder_date
      FROM f)
SELECT source_file, lines, landings, bad_lines, first_landed_at, folder_date,
       CAST(CAST(timezone('UTC', first_landed_at) AS DATE) - folder_date AS INT) AS days_late
FROM d"""

RESENT_MESSAGE_IDS_SQL = f"""
SELECT json_extract_string(body, '$.id') AS id, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT body) AS BIGINT) AS distinct_bodies, min(line_id) AS first_line_id
FROM landing_lines
WHERE CASE WHEN {_IS_OBJECT} THEN json_type(body, '$.id') = 'VARCHAR' ELSE false END
GROUP BY 1 HAVING count(*) >= 2"""


def _text_sql(j: str) -> str:
    """A JSON value as text: strings unquoted, other values as their JSON."""
    return f"(CASE json_type({j}) WHEN 'VARCHAR' THEN json_extract_string({j}, '$') WHEN 'NULL' THEN NULL ELSE CAST({j} AS VARCHAR) END)"


def _nth_sql(field: str, k: int) -> str:
    """The k-th (0-based) non-NULL value of a resource field among a bundle's resources."""
    values = f"list_transform(rs, lambda r: json_extract(r, '$.{field}'))"
    present = f"list_filter({values}, lambda x: x IS NOT NULL AND json_type(x) <> 'NULL')"
    return f"({present})[{k + 1}]"


def flattened_lines_sql(stamp: str) -> str:
    """Visit rows flattened from a ``landing_lines`` view; ``stamp`` is the SQL date of each row."""
    first_value = lambda arr, path: f"json_extract_string({arr}, '{path}')"
    return f"""
WITH good AS (
  SELECT landed_at, body FROM (SELECT * FROM landing_lines WHERE {_IS_OBJECT})
  WHERE json_type(body, '$.transactions.entry') = 'ARRAY'),
bundles AS (
  SELECT landed_at,
         CASE WHEN json_type(body, '$.id') IN ('NULL') THEN NULL ELSE {_text_sql("json_extract(body, '$.id')")} END AS id,
         unnest(CAST(json_extract(body, '$.transactions.entry') AS JSON[])) AS bundle
  FROM good),
res AS (
  SELECT landed_at, id,
         CASE WHEN json_type(bundle, '$.entry') = 'ARRAY'
              THEN list_transform(CAST(json_extract(bundle, '$.entry') AS JSON[]), lambda e: json_extract(e, '$.resource'))
         END AS rs
  FROM bundles)
SELECT id,
       {_text_sql(_nth_sql('subscriberId', 0))} AS subscriber_id,
       {first_value(_nth_sql('identifier', 0), '$[0].value')} AS patient_id,
       {first_value(_nth_sql('identifier', 1), '$[0].value')} AS medical_record,
       {first_value(_nth_sql('name', 0), '$[0].text')} AS patient_name,
       {_text_sql(_nth_sql('gender', 0))} AS gender,
       {_text_sql(_nth_sql('birthDate', 0))} AS birth_date,
       {first_value(_nth_sql('address', 0), '$[0].text')} AS address,
       {first_value(_nth_sql('name', 1), '$[0].text')} AS doctor_name,
       {_text_sql(_nth_sql('name', 3))} AS faculty,
       {_text_sql(_nth_sql('name', 4))} AS room,
       {_text_sql(_nth_sql('name', 2))} AS hospital_name,
       {first_value(_nth_sql('reasonCode', 0), '$[0].text')} AS diagnosis,
       {first_value(_nth_sql('requester', 0), '$.display')} AS requester,
       CASE WHEN rs IS NOT NULL THEN list_transform(
         list_filter(rs, lambda r: json_type(r, '$.code') IS NOT NULL AND json_type(r, '$.code') <> 'NULL'),
         lambda r: json_extract_string(r, '$.code.coding[0].display')) END AS services,
       CAST(year({stamp}) AS INT) AS year, CAST(month({stamp}) AS INT) AS month, CAST(day({stamp}) AS INT) AS day
FROM res"""


BACKFILL_VISITS_BY_LANDING_DATE_SQL = flattened_lines_sql("CAST(timezone('UTC', landed_at) AS DATE)")

INGEST_THEN_DISEASE_RATE_SQL = f"""
WITH v AS ({flattened_lines_sql("CAST(timezone('UTC', landed_at) AS DATE)")}),
c AS (SELECT faculty, diagnosis, count(*) AS n FROM v
      WHERE make_date(year, month, day) BETWEEN DATE '{REPORT_START}' AND DATE '{REPORT_END}' AND faculty IS NOT NULL
      GROUP BY faculty, diagnosis)
SELECT faculty, diagnosis, CAST(n AS BIGINT) AS patient_count,
       CAST(sum(n) OVER (PARTITION BY faculty) AS BIGINT) AS total_patients,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY faculty) AS DOUBLE) AS disease_rate
FROM c"""
