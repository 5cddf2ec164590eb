"""The report-request log: header validation, request volume and batch answering.

The reporting service receives requests naming a report and two date headers.
Here every request of the log is checked at once, and valid ones are answered
in one distributed job instead of one query per request.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encounter_analytics.functions.ages import age_band, age_in_years
from encounter_analytics.functions.dates import ingest_date, parse_date_header, utc_date
from encounter_analytics.functions.math import share_of_total
from encounter_analytics.functions.services import service_labels, service_rows
from encounter_analytics.operators.ranges import answer_keyed_ranges, answer_ranges
from encounter_analytics.operators.ranking import top_one_per_group
from encounter_analytics.plans.reports import count_by
from encounter_analytics.workspace import new_run_dir

START_MISSING = "start_missing"
START_INVALID = "start_invalid"
END_MISSING = "end_missing"
END_INVALID = "end_invalid"
END_BEFORE_START = "end_before_start"


def validate_report_requests(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse both date headers of every request and give the first reason it is refused.

    Columns: ``request_id, report, start_date, end_date, valid, reason``. A
    header is valid when it is ``YYYY-M-D`` (1-2 digit month and day, no
    spaces) naming a real date with year 1 or later. Columns named in ``keep``
    are carried along.
    """
    start_text, end_text = F.col("startdate"), F.col("enddate")
    start, end = parse_date_header(start_text), parse_date_header(end_text)
    reason = (
        F.when(start_text.isNull() | (start_text == ""), F.lit(START_MISSING))
        .when(start.isNull(), F.lit(START_INVALID))
        .when(end_text.isNull() | (end_text == ""), F.lit(END_MISSING))
        .when(end.isNull(), F.lit(END_INVALID))
        .when(end < start, F.lit(END_BEFORE_START))
    )
    return requests.select(
        "request_id",
        "report",
        start.alias("start_date"),
        end.alias("end_date"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        *(keep or []),
    )


def request_volume_per_report_month(requests: DataFrame) -> DataFrame:
    """Requests and refused requests per report and UTC month of arrival (as its first day)."""
    checked = validate_report_requests(requests, keep=["requested_at"])
    return (
        checked.withColumn("month_start", F.trunc(utc_date(F.col("requested_at")), "month"))
        .groupBy("report", "month_start")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("valid")).alias("refused"))
    )


def valid_requests(requests: DataFrame, report: str | None = None) -> DataFrame:
    """Requests (optionally of one report) whose headers pass validation."""
    if report is not None:
        requests = requests.where(F.col("report") == report)
    return validate_report_requests(requests).where("valid").select("request_id", "report", "start_date", "end_date")


def _daily_counts(visits: DataFrame, keys: list[str]) -> DataFrame:
    counts = count_by(visits, [*keys, "year", "month", "day"], drop_null=keys)
    return counts.select(*keys, ingest_date().alias("ingest_date"), "patient_count")


def answer_total_patients_requests(requests: DataFrame, visits: DataFrame) -> DataFrame:
    """Visit rows in each valid total-patients request's own range (0 when none)."""
    asked = valid_requests(requests, "total_patients")
    totals = answer_ranges(asked, _daily_counts(visits, []), [], ["patient_count"])
    return asked.join(totals, "request_id", "left").select(
        "request_id",
        "start_date",
        "end_date",
        F.coalesce(F.col("patient_count"), F.lit(0)).cast("long").alias("total_patients"),
    )


def answer_patients_per_faculty_requests(requests: DataFrame, visits: DataFrame) -> DataFrame:
    """Visit rows per non-NULL faculty in each valid per-faculty request's range."""
    asked = valid_requests(requests, "patients_per_faculty")
    return answer_keyed_ranges(asked, _daily_counts(visits, ["faculty"]), ["faculty"], ["patient_count"])


# --- answering every report type in one batch --------------------------------------
#
# Every standing report is built from sums that can be added across days
# (counts, and for mean ages the sum and count of ages). One scan of the visits
# emits, for every visit, one small row per report family it contributes to:
# ``(family, k1, k2, n, s)``. Those rows are summed per family, key and ingest
# day (partial aggregation collapses them map-side) and written once. Each report
# then adds up its family's sums over each request's own range and turns them into
# its rows. All ten reports therefore share one scan, and what is written and
# shuffled on the way to the answers is daily sums, never sums per request.

# Which family of daily sums each report is answered from.
REPORT_FAMILIES = {
    "total_patients": "total",
    "patients_per_doctor": "doctor",
    "patients_per_faculty": "faculty",
    "disease_rate_per_faculty": "faculty_diagnosis",
    "most_common_disease": "faculty_diagnosis",
    "age_band_counts": "band",
    "average_age_by_diagnosis": "diagnosis_age",
    "service_counts": "service",
    "service_gender_pivot": "service_gender",
    "services_per_room": "room",
}


AGE_BANDS = ("children", "adults", "elders")
# The column of each report's answers that holds its count or average.
ANSWER_VALUES = ("total_patients", "patient_count", "count", "average_age", "total", "total_service")

_FAMILY_ROWS = "array<struct<family:string,k1:string,k2:string,n:bigint,s:bigint>>"


def _family_row(family: str, k1: Column | None, k2: Column | None, n: Column, s: Column | None = None) -> Column:
    null = F.lit(None).cast("string")
    return F.struct(
        F.lit(family).alias("family"),
        (k1.cast("string") if k1 is not None else null).alias("k1"),
        (k2.cast("string") if k2 is not None else null).alias("k2"),
        n.cast("long").alias("n"),
        (s if s is not None else F.lit(0)).cast("long").alias("s"),
    )


def family_daily_sums(visits: DataFrame, as_of) -> DataFrame:
    """Per family, key pair and ingest day: the summed ``n`` and ``s`` every report needs.

    Columns: ``family, k1, k2, ingest_date, n, s``. The family rows come from
    two projections over disjoint columns (people and diagnoses; rooms,
    genders and services), so a columnar scan reads each column once while
    the two halves run as separate tasks.
    """
    col = F.col
    one = F.lit(1)
    date_cols = ["year", "month", "day"]

    # Age and band are added as columns once; the family rows refer to them several times.
    people = (
        visits.select(*date_cols, "doctor_name", "faculty", "diagnosis", "birth_date")
        .withColumn("_age", age_in_years(col("birth_date"), as_of))
        .withColumn("_band", age_band(col("_age")))
    )
    age, band = col("_age"), col("_band")
    diagnosed = col("diagnosis").isNotNull() & (col("diagnosis") != "")
    people_rows = F.array_compact(
        F.array(
            _family_row("total", None, None, one),
            F.when(col("doctor_name").isNotNull(), _family_row("doctor", col("doctor_name"), None, one)),
            F.when(col("faculty").isNotNull(), _family_row("faculty", col("faculty"), None, one)),
            F.when(
                col("faculty").isNotNull(), _family_row("faculty_diagnosis", col("faculty"), col("diagnosis"), one)
            ),
            F.when(band.isNotNull(), _family_row("band", band, None, one)),
            F.when(age.isNotNull() & diagnosed, _family_row("diagnosis_age", col("diagnosis"), None, one, age)),
        )
    )

    # Service labels are added as a column once; both service families read it.
    services = visits.select(*date_cols, "room", "gender", "services").withColumn(
        "_labels", F.coalesce(service_labels(col("services"), keep_empty=True), F.array().cast("array<string>"))
    )
    labels = col("_labels")
    room_rows = F.array_compact(
        F.array(F.when(col("room").isNotNull(), _family_row("room", col("room"), None, service_rows(col("services"), 1))))
    )
    per_service = F.transform(labels, lambda label: _family_row("service", label, None, one))
    per_service_gender = F.when(
        col("gender").isNotNull(),
        F.transform(labels, lambda label: _family_row("service_gender", label, col("gender"), one)),
    ).otherwise(F.array().cast(_FAMILY_ROWS))

    rows = people.select(*date_cols, F.inline(people_rows)).unionByName(
        services.select(*date_cols, F.inline(F.concat(room_rows, per_service, per_service_gender)))
    )
    return (
        rows.groupBy("family", "k1", "k2", *date_cols)
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        .select("family", "k1", "k2", ingest_date().alias("ingest_date"), "n", "s")
    )


def report_answers(requests: DataFrame, visits: DataFrame, as_of) -> dict[str, DataFrame]:
    """The answers to all valid requests, one frame per report: ``request_id`` and that report's own columns.

    A request gets as many rows as its report has; the single-row reports answer an empty range with
    zeros. Requests naming an unknown report are not answered. The shared daily sums are computed
    eagerly and written once under the session's checkpoint directory, so none of the ten frames
    scans the visits again.
    """
    spark = requests.sparkSession
    sums_path = new_run_dir(spark, "daily_sums")
    family_daily_sums(visits, as_of).write.mode("errorifexists").parquet(sums_path)
    daily = spark.read.parquet(sums_path)

    def family(report: str, key1: str = "k1", key2: str = "k2", count: str = "n") -> DataFrame:
        named = [F.col("k1").alias(key1), F.col("k2").alias(key2), F.col("n").alias(count)]
        return daily.where(F.col("family") == REPORT_FAMILIES[report]).select(*named, "s", "ingest_date")

    def of(report: str, keys: list[str], count: str, more: list[str] | None = None, total: str | None = None) -> DataFrame:
        sums = family(report, *keys, count=count)
        return answer_keyed_ranges(valid_requests(requests, report), sums, keys, [count, *(more or [])], total)

    def single_row(report: str, answers: DataFrame) -> DataFrame:
        return valid_requests(requests, report).select("request_id").join(answers, "request_id", "left").fillna(0)

    totals = answer_ranges(
        valid_requests(requests, "total_patients"), family("total_patients", count="total_patients"), [], ["total_patients"]
    )
    bands = answer_ranges(valid_requests(requests, "age_band_counts"), family("age_band_counts"), ["k1"], ["n"])
    bands = bands.groupBy("request_id").agg(
        *[F.sum(F.when(F.col("k1") == b, F.col("n"))).alias(f"{b}_count") for b in AGE_BANDS]
    )
    pairs = of("disease_rate_per_faculty", ["faculty", "diagnosis"], "patient_count", total="total_patients")
    most_common = of("most_common_disease", ["faculty", "diagnosis"], "patient_count")
    ages = of("average_age_by_diagnosis", ["diagnosis"], "n", more=["s"])
    return {
        "total_patients": single_row("total_patients", totals),
        "patients_per_doctor": of("patients_per_doctor", ["doctor_name"], "patient_count"),
        "patients_per_faculty": of("patients_per_faculty", ["faculty"], "patient_count"),
        "disease_rate_per_faculty": pairs.withColumn(
            "disease_rate", share_of_total(F.col("patient_count"), F.col("total_patients"))
        ),
        "most_common_disease": top_one_per_group(most_common, ["request_id", "faculty"], "diagnosis", "patient_count"),
        "age_band_counts": single_row("age_band_counts", bands),
        "average_age_by_diagnosis": ages.select(
            "request_id", "diagnosis", (F.col("s") / F.col("n")).cast("long").alias("average_age")
        ),
        "service_counts": of("service_counts", ["service"], "total"),
        "service_gender_pivot": of("service_gender_pivot", ["service", "gender"], "total"),
        "services_per_room": of("services_per_room", ["room"], "total_service"),
    }


def answer_report_requests(requests: DataFrame, visits: DataFrame, as_of) -> DataFrame:
    """Answer every valid request with the report it names: ``request_id, report, answer``.

    ``answer`` is one report row as JSON text (NULL fields left out).
    """
    parts = [
        answers.select("request_id", F.lit(report).alias("report"), F.to_json(F.struct(*answers.columns[1:])).alias("answer"))
        for report, answers in report_answers(requests, visits, as_of).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def write_report_answers(requests: DataFrame, visits: DataFrame, as_of, folder: str) -> None:
    """Write the answers as one table per report, ``<folder>/<report>``, with the report's own columns."""
    for report, answers in report_answers(requests, visits, as_of).items():
        answers.write.mode("errorifexists").parquet(f"{folder}/{report}")


def stack_report_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The answer tables as one: ``request_id, report, key1, key2, value, disease_rate``.

    The keys are the report's grouping columns, or the age band; ``value`` is its count or average.
    """

    def stacked(report: str) -> DataFrame:
        table = spark.read.parquet(f"{folder}/{report}")
        if report == "age_band_counts":
            bands = [F.struct(F.lit(b).alias("band"), F.col(f"{b}_count").alias("count")) for b in AGE_BANDS]
            table = table.select("request_id", F.inline(F.array(*bands)))
        value = next(c for c in table.columns if c in ANSWER_VALUES)
        keys = table.columns[1 : table.columns.index(value)]
        key1, key2 = [*(F.col(k) for k in keys), F.lit(None), F.lit(None)][:2]
        rate = F.col("disease_rate") if "disease_rate" in table.columns else F.lit(None)
        return table.select(
            "request_id",
            F.lit(report).alias("report"),
            key1.cast("string").alias("key1"),
            key2.cast("string").alias("key2"),
            F.col(value).cast("long").alias("value"),
            rate.cast("double").alias("disease_rate"),
        )

    return reduce(DataFrame.unionByName, map(stacked, REPORT_FAMILIES))
