"""Scheduled report jobs over the visit table.

Each ``run_*`` function takes a session and the folder holding the tables
(``visits.parquet``), applies the standing window and dates from
``settings``, and returns the report as a lazy DataFrame. Beside most jobs is
the same report written as plain SQL over a ``visits`` view; the tests run that
SQL on DuckDB as an independent statement of what the job must return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encounter_analytics.functions.dates import parse_range_bounds
from encounter_analytics.operators.filters import filter_date_range
from encounter_analytics.plans import approximate, history, quality, reports
from encounter_analytics.plans.settings import (
    AGE_AS_OF,
    REPORT_END,
    REPORT_START,
    TOP_DOCTORS,
    TOP_SERVICES,
    table_path,
)
from encounter_analytics.schemas import PARTITION_COLUMNS, VISIT_COLUMNS
from encounter_analytics.sources.visits import read_visits, write_partitioned
from encounter_analytics.workspace import new_run_dir


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_visits(spark, table_path(tables_dir, "visits"))


def _quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_date_range(_visits(spark, tables_dir), REPORT_START, REPORT_END)


# --- SQL building blocks for the reference statements -----------------------

_IN_QUARTER = (
    f"make_date(year, month, day) BETWEEN DATE '{REPORT_START}' AND DATE '{REPORT_END}'"
)


def _age_sql(col: str, accept_iso: bool = False) -> str:
    """Age on the standing date from a birth-date text, as a SQL expression."""
    y, md = AGE_AS_OF.year, AGE_AS_OF.month * 100 + AGE_AS_OF.day
    n = f"TRY_CAST(trim({col}) AS BIGINT)"

    def from_parts(yy: str, mm: str, dd: str) -> str:
        return (
            f"CASE WHEN {yy} >= 1 AND {mm} BETWEEN 1 AND 12 AND {dd} >= 1 "
            f"AND {dd} <= day(last_day(make_date({yy}, {mm}, 1))) "
            f"THEN {y} - {yy} - CASE WHEN {mm} * 100 + {dd} > {md} THEN 1 ELSE 0 END END"
        )

    dmy = from_parts(
        f"CAST(split_part({col}, '-', 3) AS INT)",
        f"CAST(split_part({col}, '-', 2) AS INT)",
        f"CAST(split_part({col}, '-', 1) AS INT)",
    )
    ymd = from_parts(
        f"CAST(split_part({col}, '-', 1) AS INT)",
        f"CAST(split_part({col}, '-', 2) AS INT)",
        f"CAST(split_part({col}, '-', 3) AS INT)",
    )
    iso = f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN {ymd} " if accept_iso else ""
    raw = (
        f"CASE WHEN regexp_full_match({col}, ' *[+-]?[0-9]+ *') THEN "
        f"CASE WHEN {n} < 200 AND {n} >= {y - 9999} THEN {n} "
        f"WHEN {n} BETWEEN 200 AND 9999 THEN {y} - {n} END "
        f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN {dmy} "
        f"{iso}END"
    )
    return f"CASE WHEN ({raw}) < 200 THEN CAST(({raw}) AS INT) END"


def _band_sql(age: str) -> str:
    return f"CASE WHEN {age} < 18 THEN 'children' WHEN {age} < 60 THEN 'adults' WHEN {age} >= 60 THEN 'elders' END"


_LABELS = "list_transform(list_filter(services, lambda s: s IS NOT NULL), lambda s: replace(s, '\"', ''))"
_LABELS_KEEP_EMPTY = f"CASE WHEN len({_LABELS}) = 0 THEN [''] ELSE {_LABELS} END"
_LISTED = "len(list_filter(services, lambda s: s IS NOT NULL))"


# --- the ten standing reports ------------------------------------------------


def run_total_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits ingested in the report window."""
    return reports.total_patients(_quarter(spark, tables_dir))


TOTAL_PATIENTS_SQL = f"SELECT CAST(count(*) AS BIGINT) AS total_patients FROM visits WHERE {_IN_QUARTER}"


def run_patients_per_doctor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per doctor in the report window."""
    return reports.patients_per_doctor(_quarter(spark, tables_dir))


PATIENTS_PER_DOCTOR_SQL = f"""
SELECT doctor_name, CAST(count(*) AS BIGINT) AS patient_count FROM visits
WHERE {_IN_QUARTER} AND doctor_name IS NOT NULL GROUP BY doctor_name"""


def run_patients_per_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per faculty in the report window."""
    return reports.patients_per_faculty(_quarter(spark, tables_dir))


PATIENTS_PER_FACULTY_SQL = f"""
SELECT faculty, CAST(count(*) AS BIGINT) AS patient_count FROM visits
WHERE {_IN_QUARTER} AND faculty IS NOT NULL GROUP BY faculty"""


def run_faculty_diagnosis_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per faculty and diagnosis in the report window, NULLs kept as groups."""
    return reports.faculty_diagnosis_counts(_quarter(spark, tables_dir))


FACULTY_DIAGNOSIS_COUNTS_SQL = f"""
SELECT faculty, diagnosis, CAST(count(*) AS BIGINT) AS patient_count FROM visits
WHERE {_IN_QUARTER} GROUP BY faculty, diagnosis"""


def run_faculty_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per faculty in the report window, re-aggregated from the faculty-diagnosis counts."""
    return reports.faculty_totals(reports.faculty_diagnosis_counts(_quarter(spark, tables_dir)))


FACULTY_TOTALS_SQL = f"""
SELECT faculty, CAST(sum(n) AS BIGINT) AS total_patients
FROM (SELECT faculty, diagnosis, count(*) AS n FROM visits WHERE {_IN_QUARTER} GROUP BY faculty, diagnosis)
WHERE faculty IS NOT NULL GROUP BY faculty"""


def run_disease_rate_per_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each diagnosis's share of its faculty's visits in the report window."""
    return reports.disease_rate_per_faculty(_quarter(spark, tables_dir))


DISEASE_RATE_PER_FACULTY_SQL = f"""
WITH c AS (SELECT faculty, diagnosis, count(*) AS n FROM visits
           WHERE {_IN_QUARTER} AND faculty IS NOT NULL GROUP BY faculty, diagnosis)
SELECT faculty, diagnosis, CAST(n AS BIGINT) AS patient_count,
       CAST(sum(n) OVER (PARTITION BY faculty) AS BIGINT) AS total_patients,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY faculty) AS DOUBLE) AS disease_rate
FROM c"""


def run_most_common_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most common diagnosis of each faculty in the report window."""
    return reports.most_common_disease(_quarter(spark, tables_dir))


MOST_COMMON_DISEASE_SQL = f"""
WITH c AS (SELECT faculty, diagnosis, count(*) AS n FROM visits
           WHERE {_IN_QUARTER} AND faculty IS NOT NULL GROUP BY faculty, diagnosis),
r AS (SELECT *, row_number() OVER (PARTITION BY faculty ORDER BY n DESC, diagnosis ASC NULLS LAST) AS rk FROM c)
SELECT faculty, diagnosis, CAST(n AS BIGINT) AS patient_count FROM r WHERE rk = 1"""


def run_age_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per age band in the report window."""
    return reports.age_band_counts(_quarter(spark, tables_dir), AGE_AS_OF)


def _age_band_counts_sql(accept_iso: bool) -> str:
    band = _band_sql(_age_sql("birth_date", accept_iso))
    return f"""
SELECT CAST(count(*) FILTER (WHERE b = 'children') AS BIGINT) AS children_count,
       CAST(count(*) FILTER (WHERE b = 'adults') AS BIGINT) AS adults_count,
       CAST(count(*) FILTER (WHERE b = 'elders') AS BIGINT) AS elders_count
FROM (SELECT {band} AS b FROM visits WHERE {_IN_QUARTER})"""


AGE_BAND_COUNTS_SQL = _age_band_counts_sql(False)


def run_age_band_counts_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per age band in the report window, also reading ISO birth dates."""
    return reports.age_band_counts(_quarter(spark, tables_dir), AGE_AS_OF, accept_iso=True)


AGE_BAND_COUNTS_ISO_SQL = _age_band_counts_sql(True)


def run_average_age_by_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average age per diagnosis in the report window."""
    return reports.average_age_by_diagnosis(_quarter(spark, tables_dir), AGE_AS_OF)


def _average_age_sql(accept_iso: bool) -> str:
    return f"""
SELECT diagnosis, CAST(trunc(avg(age)) AS BIGINT) AS average_age
FROM (SELECT diagnosis, {_age_sql('birth_date', accept_iso)} AS age FROM visits WHERE {_IN_QUARTER})
WHERE age IS NOT NULL AND diagnosis IS NOT NULL AND diagnosis <> '' GROUP BY diagnosis"""


AVERAGE_AGE_BY_DIAGNOSIS_SQL = _average_age_sql(False)


def run_average_age_by_diagnosis_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average age per diagnosis in the report window, also reading ISO birth dates."""
    return reports.average_age_by_diagnosis(_quarter(spark, tables_dir), AGE_AS_OF, accept_iso=True)


AVERAGE_AGE_BY_DIAGNOSIS_ISO_SQL = _average_age_sql(True)


def run_service_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service label occurrences in the report window; empty lists count under ''."""
    return reports.service_counts(_quarter(spark, tables_dir), keep_empty=True)


SERVICE_COUNTS_SQL = f"""
SELECT service, CAST(count(*) AS BIGINT) AS total
FROM (SELECT unnest({_LABELS_KEEP_EMPTY}) AS service FROM visits WHERE {_IN_QUARTER} AND services IS NOT NULL)
GROUP BY service"""


def run_service_counts_real_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed service occurrences in the report window."""
    return reports.service_counts(_quarter(spark, tables_dir), keep_empty=False)


SERVICE_COUNTS_REAL_ONLY_SQL = f"""
SELECT service, CAST(count(*) AS BIGINT) AS total
FROM (SELECT unnest({_LABELS}) AS service FROM visits WHERE {_IN_QUARTER} AND services IS NOT NULL)
GROUP BY service"""


def run_services_per_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service rows per room in the report window; visits without services count 1."""
    return reports.services_per_room(_quarter(spark, tables_dir), keep_empty=True)


SERVICES_PER_ROOM_SQL = f"""
SELECT room, CAST(sum(greatest(coalesce({_LISTED}, 0), 1)) AS BIGINT) AS total_service
FROM visits WHERE {_IN_QUARTER} AND room IS NOT NULL GROUP BY room"""


def run_services_per_room_real_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed service rows per room in the report window (a room can show 0)."""
    return reports.services_per_room(_quarter(spark, tables_dir), keep_empty=False)


SERVICES_PER_ROOM_REAL_ONLY_SQL = f"""
SELECT room, CAST(sum(coalesce({_LISTED}, 0)) AS BIGINT) AS total_service
FROM visits WHERE {_IN_QUARTER} AND room IS NOT NULL GROUP BY room"""


def run_service_gender_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service use by gender in the report window: one count column per observed gender."""
    return reports.service_gender_pivot(_quarter(spark, tables_dir))


def run_service_gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service use per service and gender in the report window, in long form."""
    return reports.service_gender_counts(_quarter(spark, tables_dir))


SERVICE_GENDER_COUNTS_SQL = f"""
SELECT service, gender, CAST(count(*) AS BIGINT) AS total
FROM (SELECT gender, unnest({_LABELS_KEEP_EMPTY}) AS service FROM visits
      WHERE {_IN_QUARTER} AND services IS NOT NULL AND gender IS NOT NULL)
GROUP BY service, gender"""


# --- breakdowns of the standing reports ---------------------------------------


def run_age_band_by_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age band counts per faculty in the report window."""
    return reports.age_band_by_faculty(_quarter(spark, tables_dir), AGE_AS_OF)


AGE_BAND_BY_FACULTY_SQL = f"""
SELECT faculty,
       CAST(count(*) FILTER (WHERE b = 'children') AS BIGINT) AS children_count,
       CAST(count(*) FILTER (WHERE b = 'adults') AS BIGINT) AS adults_count,
       CAST(count(*) FILTER (WHERE b = 'elders') AS BIGINT) AS elders_count
FROM (SELECT faculty, {_band_sql(_age_sql('birth_date'))} AS b FROM visits
      WHERE {_IN_QUARTER} AND faculty IS NOT NULL)
GROUP BY faculty"""


def run_average_age_by_faculty_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average age and visits used per faculty and diagnosis in the report window."""
    return reports.average_age_by_faculty_diagnosis(_quarter(spark, tables_dir), AGE_AS_OF)


AVERAGE_AGE_BY_FACULTY_DIAGNOSIS_SQL = f"""
SELECT faculty, diagnosis, CAST(trunc(avg(age)) AS BIGINT) AS average_age, CAST(count(*) AS BIGINT) AS visits
FROM (SELECT faculty, diagnosis, {_age_sql('birth_date')} AS age FROM visits
      WHERE {_IN_QUARTER} AND faculty IS NOT NULL)
WHERE age IS NOT NULL AND diagnosis IS NOT NULL AND diagnosis <> '' GROUP BY faculty, diagnosis"""


def run_aged_diagnosed_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits in the report window with a readable age and a diagnosis."""
    return reports.aged_diagnosed_visits(_quarter(spark, tables_dir), AGE_AS_OF)


AGED_DIAGNOSED_VISITS_SQL = f"""
SELECT id, patient_id, diagnosis, birth_date, age
FROM (SELECT id, patient_id, diagnosis, birth_date, {_age_sql('birth_date')} AS age FROM visits WHERE {_IN_QUARTER})
WHERE age IS NOT NULL AND diagnosis IS NOT NULL AND diagnosis <> ''"""


def run_diagnosis_share_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each diagnosis's share of visits within each age band in the report window."""
    return reports.diagnosis_share_by_age_band(_quarter(spark, tables_dir), AGE_AS_OF)


DIAGNOSIS_SHARE_BY_AGE_BAND_SQL = f"""
WITH c AS (SELECT band, diagnosis, count(*) AS n
           FROM (SELECT {_band_sql(_age_sql('birth_date'))} AS band, diagnosis FROM visits WHERE {_IN_QUARTER})
           WHERE band IS NOT NULL GROUP BY band, diagnosis)
SELECT band, diagnosis, CAST(n AS BIGINT) AS patient_count,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY band) AS DOUBLE) AS share
FROM c"""


def run_service_counts_by_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed service occurrences per faculty in the report window."""
    return reports.service_counts_by_faculty(_quarter(spark, tables_dir))


SERVICE_COUNTS_BY_FACULTY_SQL = f"""
SELECT faculty, service, CAST(count(*) AS BIGINT) AS total
FROM (SELECT faculty, unnest({_LABELS}) AS service FROM visits
      WHERE {_IN_QUARTER} AND faculty IS NOT NULL AND services IS NOT NULL)
GROUP BY faculty, service"""


def run_gender_counts_per_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per gender value within each faculty in the report window, with shares."""
    return reports.gender_counts_per_faculty(_quarter(spark, tables_dir))


GENDER_COUNTS_PER_FACULTY_SQL = f"""
WITH c AS (SELECT faculty, gender, count(*) AS n FROM visits
           WHERE {_IN_QUARTER} AND faculty IS NOT NULL AND gender IS NOT NULL GROUP BY faculty, gender)
SELECT faculty, gender, CAST(n AS BIGINT) AS patient_count,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY faculty) AS DOUBLE) AS share
FROM c"""


def run_top_services_per_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most used listed services of each room in the report window."""
    return reports.top_services_per_room(_quarter(spark, tables_dir), TOP_SERVICES)


TOP_SERVICES_PER_ROOM_SQL = f"""
WITH c AS (SELECT room, service, count(*) AS n
           FROM (SELECT room, unnest({_LABELS}) AS service FROM visits
                 WHERE {_IN_QUARTER} AND room IS NOT NULL AND services IS NOT NULL)
           GROUP BY room, service),
r AS (SELECT *, row_number() OVER (PARTITION BY room ORDER BY n DESC, service ASC) AS rk FROM c)
SELECT room, CAST(rk AS INT) AS rank, service, CAST(n AS BIGINT) AS total FROM r WHERE rk <= {TOP_SERVICES}"""


def run_top_doctors_per_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest doctors of each faculty in the report window."""
    return reports.top_doctors_per_faculty(_quarter(spark, tables_dir), TOP_DOCTORS)


TOP_DOCTORS_PER_FACULTY_SQL = f"""
WITH c AS (SELECT faculty, doctor_name, count(*) AS n FROM visits
           WHERE {_IN_QUARTER} AND faculty IS NOT NULL AND doctor_name IS NOT NULL GROUP BY faculty, doctor_name),
r AS (SELECT *, row_number() OVER (PARTITION BY faculty ORDER BY n DESC, doctor_name ASC) AS rk FROM c)
SELECT faculty, CAST(rk AS INT) AS rank, doctor_name, CAST(n AS BIGINT) AS patient_count FROM r WHERE rk <= {TOP_DOCTORS}"""


def run_distinct_patients_per_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patient ids and visits per faculty in the report window."""
    return reports.distinct_patients_per_faculty(_quarter(spark, tables_dir))


DISTINCT_PATIENTS_PER_FACULTY_SQL = f"""
SELECT faculty, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients, CAST(count(*) AS BIGINT) AS visits
FROM visits WHERE {_IN_QUARTER} AND faculty IS NOT NULL GROUP BY faculty"""


def run_service_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per service occurrence in the report window, with date, faculty, room and gender."""
    return reports.service_occurrences(_quarter(spark, tables_dir))


SERVICE_OCCURRENCES_SQL = f"""
SELECT year, month, day, faculty, room, gender, unnest({_LABELS_KEEP_EMPTY}) AS service
FROM visits WHERE {_IN_QUARTER} AND services IS NOT NULL
UNION ALL
SELECT year, month, day, faculty, room, gender, CAST(NULL AS VARCHAR) AS service
FROM visits WHERE {_IN_QUARTER} AND services IS NULL"""


def run_visits_in_range(spark: SparkSession, tables_dir: str, start: str = "2024-1-1", end: str = "2024-03-31") -> DataFrame:
    """Visit rows of a range given as text bounds; bad bounds raise before anything is read."""
    lo, hi = parse_range_bounds(start, end)
    return filter_date_range(_visits(spark, tables_dir), lo, hi)


VISITS_IN_RANGE_SQL = f"SELECT * FROM visits WHERE {_IN_QUARTER}"


# --- approximate reports -------------------------------------------------------


def run_approx_distinct_patients_per_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct patients per faculty in the report window."""
    return approximate.approx_distinct_patients_per_faculty(_quarter(spark, tables_dir))


def run_approx_median_age_by_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median age per diagnosis in the report window."""
    return approximate.approx_median_age_by_diagnosis(_quarter(spark, tables_dir), AGE_AS_OF)


def run_approx_top_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services making up at least 1% of service use in the report window."""
    return approximate.frequent_services(_quarter(spark, tables_dir), 0.01)


# --- whole-table history ---------------------------------------------------------


def run_daily_total_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per ingest day across the whole table."""
    return history.daily_total_patients(_visits(spark, tables_dir))


DAILY_TOTAL_PATIENTS_SQL = """
SELECT make_date(year, month, day) AS ingest_date, CAST(count(*) AS BIGINT) AS total_patients
FROM visits GROUP BY year, month, day"""


def run_cumulative_patients_per_doctor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of visits per doctor by ingest date."""
    return history.cumulative_patients_per_doctor(_visits(spark, tables_dir))


CUMULATIVE_PATIENTS_PER_DOCTOR_SQL = """
WITH d AS (SELECT doctor_name, make_date(year, month, day) AS ingest_date, count(*) AS n
           FROM visits WHERE doctor_name IS NOT NULL GROUP BY ALL)
SELECT doctor_name, ingest_date, CAST(n AS BIGINT) AS day_count,
       CAST(sum(n) OVER (PARTITION BY doctor_name ORDER BY ingest_date) AS BIGINT) AS running_total
FROM d"""


def run_rolling_7day_patients_per_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day moving visit count per faculty for each day it has visits."""
    return history.rolling_7day_patients_per_faculty(_visits(spark, tables_dir))


ROLLING_7DAY_PATIENTS_PER_FACULTY_SQL = """
WITH d AS (SELECT faculty, make_date(year, month, day) AS ingest_date, count(*) AS n
           FROM visits WHERE faculty IS NOT NULL GROUP BY ALL)
SELECT a.faculty, a.ingest_date, CAST(a.n AS BIGINT) AS day_count, CAST(sum(b.n) AS BIGINT) AS week_count
FROM d a JOIN d b ON a.faculty = b.faculty
 AND b.ingest_date BETWEEN a.ingest_date - INTERVAL 6 DAY AND a.ingest_date
GROUP BY a.faculty, a.ingest_date, a.n"""


def run_monthly_patients_per_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per faculty per ingest month across the whole table."""
    return history.monthly_patients_per_faculty(_visits(spark, tables_dir))


MONTHLY_PATIENTS_PER_FACULTY_SQL = """
SELECT year, month, faculty, CAST(count(*) AS BIGINT) AS patient_count
FROM visits WHERE faculty IS NOT NULL GROUP BY year, month, faculty"""


def run_doctor_monthly_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per doctor per ingest month across the whole table."""
    return history.doctor_monthly_workload(_visits(spark, tables_dir))


DOCTOR_MONTHLY_WORKLOAD_SQL = """
SELECT year, month, doctor_name, CAST(count(*) AS BIGINT) AS patient_count
FROM visits WHERE doctor_name IS NOT NULL GROUP BY year, month, doctor_name"""


def run_monthly_disease_rate_per_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each diagnosis's share of its faculty's visits per ingest month."""
    return history.monthly_disease_rate_per_faculty(_visits(spark, tables_dir))


MONTHLY_DISEASE_RATE_PER_FACULTY_SQL = """
WITH c AS (SELECT year, month, faculty, diagnosis, count(*) AS n FROM visits
           WHERE faculty IS NOT NULL GROUP BY year, month, faculty, diagnosis)
SELECT year, month, faculty, diagnosis, CAST(n AS BIGINT) AS patient_count,
       CAST(sum(n) OVER (PARTITION BY year, month, faculty) AS BIGINT) AS total_patients,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY year, month, faculty) AS DOUBLE) AS disease_rate
FROM c"""


def run_most_common_disease_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most common diagnosis of each faculty in each ingest month."""
    return history.most_common_disease_by_month(_visits(spark, tables_dir))


MOST_COMMON_DISEASE_BY_MONTH_SQL = """
WITH c AS (SELECT year, month, faculty, diagnosis, count(*) AS n FROM visits
           WHERE faculty IS NOT NULL GROUP BY year, month, faculty, diagnosis),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month, faculty ORDER BY n DESC, diagnosis ASC NULLS LAST) AS rk
      FROM c)
SELECT year, month, faculty, diagnosis, CAST(n AS BIGINT) AS patient_count FROM r WHERE rk = 1"""


def run_visits_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit history size per patient id across the whole table."""
    return history.visits_per_patient(_visits(spark, tables_dir))


VISITS_PER_PATIENT_SQL = """
SELECT patient_id, CAST(count(*) AS BIGINT) AS visit_count,
       CAST(count(DISTINCT make_date(year, month, day)) AS BIGINT) AS distinct_days,
       min(make_date(year, month, day)) AS first_date, max(make_date(year, month, day)) AS last_date
FROM visits WHERE patient_id IS NOT NULL GROUP BY patient_id"""


def run_services_per_room_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service rows per room per ingest day across the whole table."""
    return reports.services_per_room_daily(_visits(spark, tables_dir))


SERVICES_PER_ROOM_DAILY_SQL = f"""
SELECT room, make_date(year, month, day) AS ingest_date,
       CAST(sum(greatest(coalesce({_LISTED}, 0), 1)) AS BIGINT) AS total_service
FROM visits WHERE room IS NOT NULL GROUP BY room, year, month, day"""


# --- data quality -------------------------------------------------------------------


def run_visit_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and empty values per visit column across the whole table."""
    return quality.visit_null_profile(_visits(spark, tables_dir))


def _null_profile_sql() -> str:
    parts = []
    for c in VISIT_COLUMNS:
        if c == "services":
            empty = "count(*) FILTER (WHERE len(services) = 0)"
        elif c in PARTITION_COLUMNS:
            empty = "0"
        else:
            empty = f"count(*) FILTER (WHERE {c} = '')"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
            f"CAST({empty} AS BIGINT) AS empty_count, CAST(count(*) AS BIGINT) AS rows FROM visits"
        )
    return "\nUNION ALL\n".join(parts)


VISIT_NULL_PROFILE_SQL = _null_profile_sql()


def run_unparsed_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth-date texts that give no age, with how many visits carry each."""
    return quality.unparsed_birth_dates(_visits(spark, tables_dir), AGE_AS_OF)


UNPARSED_BIRTH_DATES_SQL = f"""
SELECT birth_date, CAST(count(*) AS BIGINT) AS visits FROM visits
WHERE ({_age_sql('birth_date')}) IS NULL GROUP BY birth_date"""


def run_birth_date_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct birth-date text read as a birth date, an age and an age band."""
    return quality.birth_date_ages(_visits(spark, tables_dir), AGE_AS_OF)


def _birth_sql(col: str) -> str:
    """Birth date read from a birth-date text on the standing date, as a SQL expression (NULL when no age)."""
    y, m, d = AGE_AS_OF.year, AGE_AS_OF.month, AGE_AS_OF.day
    n = f"TRY_CAST(trim({col}) AS BIGINT)"
    dd = f"CAST(split_part({col}, '-', 1) AS INT)"
    mm = f"CAST(split_part({col}, '-', 2) AS INT)"
    yy = f"CAST(split_part({col}, '-', 3) AS INT)"
    return (
        f"CASE WHEN ({_age_sql(col)}) IS NULL THEN NULL "
        f"WHEN regexp_full_match({col}, ' *[+-]?[0-9]+ *') THEN "
        f"CASE WHEN {n} < 200 THEN CAST(DATE '{AGE_AS_OF}' - to_years(CAST({n} AS INT)) AS DATE) "
        f"ELSE make_date(CAST({n} AS INT), 1, 1) END "
        f"ELSE make_date({yy}, {mm}, {dd}) END"
    )


BIRTH_DATE_AGES_SQL = f"""
SELECT birth_date, {_birth_sql('birth_date')} AS birth, {_age_sql('birth_date')} AS age,
       {_band_sql(_age_sql('birth_date'))} AS band
FROM (SELECT DISTINCT birth_date FROM visits WHERE birth_date IS NOT NULL)"""


def run_services_per_visit_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visits list each number of services."""
    return quality.services_per_visit_histogram(_visits(spark, tables_dir))


SERVICES_PER_VISIT_HISTOGRAM_SQL = f"""
SELECT CAST({_LISTED} AS INT) AS n_services, CAST(count(*) AS BIGINT) AS visits FROM visits GROUP BY 1"""


def run_duplicate_visit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit rows stored more than once, with their number of copies."""
    return quality.duplicate_visit_rows(_visits(spark, tables_dir))


_ALL_COLUMNS = ", ".join(VISIT_COLUMNS)

DUPLICATE_VISIT_ROWS_SQL = f"""
SELECT {_ALL_COLUMNS}, CAST(count(*) AS BIGINT) AS copies FROM visits
GROUP BY {_ALL_COLUMNS} HAVING count(*) >= 2"""


def run_dedupe_replayed_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the visit table with each distinct row once, as a new partitioned table."""
    target = new_run_dir(spark, "visits_deduplicated")
    write_partitioned(quality.distinct_visit_rows(_visits(spark, tables_dir)), target, mode="errorifexists")
    return read_visits(spark, target)


DEDUPE_REPLAYED_VISITS_SQL = f"SELECT DISTINCT {_ALL_COLUMNS} FROM visits"


def run_visits_per_hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per hospital in the report quarter."""
    return reports.visits_per_hospital(_quarter(spark, tables_dir))


VISITS_PER_HOSPITAL_SQL = f"""
SELECT hospital_name, CAST(count(*) AS BIGINT) AS patient_count FROM visits
WHERE {_IN_QUARTER} AND hospital_name IS NOT NULL GROUP BY hospital_name"""


def run_services_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services ordered in the same visit in the report quarter."""
    return reports.services_ordered_together(_quarter(spark, tables_dir))


SERVICES_ORDERED_TOGETHER_SQL = f"""
WITH v AS (
  SELECT row_number() OVER () AS visit, list_distinct(list_transform(
           list_filter(services, lambda s: s IS NOT NULL), lambda s: replace(s, '"', ''))) AS labels
  FROM visits WHERE {_IN_QUARTER}),
s AS (SELECT visit, unnest(labels) AS service FROM v),
c AS (SELECT service, count(*) AS n FROM s GROUP BY service)
SELECT a.service AS service_a, b.service AS service_b, CAST(count(*) AS BIGINT) AS visits_both,
       CAST(any_value(ca.n) AS BIGINT) AS visits_a, CAST(any_value(cb.n) AS BIGINT) AS visits_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT visit) FROM s) / (any_value(ca.n) * any_value(cb.n)) AS lift
FROM s a JOIN s b ON a.visit = b.visit AND a.service < b.service
JOIN c ca ON ca.service = a.service JOIN c cb ON cb.service = b.service
GROUP BY a.service, b.service"""


def run_return_visits_per_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients of each faculty who came back within 30 days of a stay in the report quarter."""
    return history.return_visits_per_faculty(_visits(spark, tables_dir), REPORT_START, REPORT_END)


RETURN_VISITS_PER_FACULTY_SQL = f"""
WITH p AS (SELECT DISTINCT faculty, patient_id, make_date(year, month, day) AS d FROM visits
           WHERE patient_id IS NOT NULL AND patient_id <> 'P999999999999'),
s AS (SELECT *, EXISTS (SELECT 1 FROM p q WHERE q.patient_id = p.patient_id AND q.d > p.d AND q.d <= p.d + 30) AS back
      FROM p WHERE faculty IS NOT NULL AND d BETWEEN DATE '{REPORT_START}' AND DATE '{REPORT_END}')
SELECT faculty, CAST(count(*) AS BIGINT) AS stays, CAST(count(*) FILTER (WHERE back) AS BIGINT) AS returned,
       CAST(count(*) FILTER (WHERE back) AS DOUBLE) / count(*) AS return_rate
FROM s GROUP BY faculty"""


def run_weekly_diagnosis_excess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per week and diagnosis against the eight weeks before."""
    return history.weekly_diagnosis_excess(_visits(spark, tables_dir))


WEEKLY_DIAGNOSIS_EXCESS_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('week', make_date(year, month, day)) AS DATE) AS w, diagnosis, count(*) AS n
  FROM (SELECT DISTINCT * FROM visits) WHERE diagnosis <> '' GROUP BY ALL),
e AS (SELECT a.w, a.diagnosis, a.n, coalesce((SELECT sum(b.n) FROM c b WHERE b.diagnosis = a.diagnosis
             AND b.w < a.w AND b.w >= a.w - 56), 0) / 8.0 AS expected
      FROM c a WHERE a.w >= (SELECT min(date_trunc('week', make_date(year, month, day))) + INTERVAL 56 DAY FROM visits))
SELECT w AS week_start, diagnosis, CAST(n AS BIGINT) AS visit_count, CAST(expected AS DOUBLE) AS expected,
       CAST(n - expected AS DOUBLE) AS excess
FROM e"""


def run_patient_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per identified patient."""
    return history.patient_register(_visits(spark, tables_dir))


def _latest_sql(column: str) -> str:
    order = f"ORDER BY make_date(year, month, day) DESC, {column}"
    return f"first({column} {order}) FILTER (WHERE trim({column}, ' ') <> '') AS {column}"


PATIENT_REGISTER_SQL = f"""
SELECT patient_id, {", ".join(map(_latest_sql, ("subscriber_id", "patient_name", "gender", "birth_date", "address")))},
       coalesce(list_sort(list(DISTINCT medical_record) FILTER (WHERE medical_record IS NOT NULL)), []) AS medical_records
FROM visits WHERE patient_id <> 'P999999999999' GROUP BY patient_id"""
