"""Expression vectors for the column functions: ages, service labels, dates, JSON checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encounter_analytics.functions import (
    is_json_object,
    listed_service_count,
    parse_date_bound,
    parse_date_header,
    parse_range_bounds,
    service_labels,
    service_rows,
    utc_date,
)

AS_OF = dt.date(2024, 6, 15)

AGE_VECTORS = [
    ("45", 45), ("+45", 45), ("0045", 45), (" 45 ", 45), ("0", 0), ("199", 199), ("-3", -3),
    ("1980", 44), ("1825", 199), ("2030", -6),
    ("200", None), ("1824", None),
    ("10000", None), ("99999999999", None), ("-9000", None), ("-7975", -7975), ("-7976", None),
    ("15-06-1964", 60), ("16-06-1964", 59), ("5-3-2000", 24), ("29-02-2004", 20),
    ("31-02-2000", None), ("1990-05-17", None), ("17/05/1990", None), ("17-05-90", None),
    ("45.0", None), ("", None), ("  ", None), ("unknown", None), (None, None), (" 15-06-1964", None),
    ("00-01-2000", None), ("01-13-2000", None), ("01-01-0000", None),
    ("45\n", None), ("\t45", None), ("15-06-1964\n", None),
]


@pytest.mark.parametrize(
    "services, keep, drop",
    [
        (["ECG", "ECG"], ["ECG", "ECG"], ["ECG", "ECG"]),
        (["CT, head"], ["CT, head"], ["CT, head"]),
        (['5" bandage'], ["5 bandage"], ["5 bandage"]),
        (["a", None, "b"], ["a", "b"], ["a", "b"]),
        ([], [""], []),
        ([None], [""], []),
        (None, None, None),
    ],
)
def test_service_labels(spark, services, keep, drop):
    df = spark.createDataFrame([(services,)], "s array<string>")
    row = df.select(
        service_labels(F.col("s"), True).alias("k"),
        service_labels(F.col("s"), False).alias("d"),
    ).first()
    assert row.k == keep
    assert row.d == drop


def test_service_row_counts(spark):
    df = spark.createDataFrame([(["a", None, "b"],), ([],), ([None],), (None,)], "s array<string>")
    rows = df.select(
        listed_service_count(F.col("s")).alias("n"), service_rows(F.col("s"), 1).alias("r1"), service_rows(F.col("s"), 0).alias("r0")
    ).collect()
    assert [(r.n, r.r1, r.r0) for r in rows] == [(2, 2, 2), (0, 1, 0), (0, 1, 0), (None, 1, 0)]


def test_date_headers(spark):
    texts = ["2024-01-09", "2024-1-9", "2024-02-30", "2023-02-29", "01-02-2024", "2024/01/02",
             " 2024-01-02", "2024-01-02 10:00", "", None, "words", "0000-01-01", "0001-01-01", "2024-01-02\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date_header(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2024, 1, 9), dt.date(2024, 1, 9), None, None, None, None, None, None, None, None,
                   None, None, dt.date(1, 1, 1), None]


def test_range_bounds():
    assert parse_range_bounds("2024-1-9", "2024-1-10") == (dt.date(2024, 1, 9), dt.date(2024, 1, 10))
    assert parse_date_bound(dt.date(2024, 2, 1)) == dt.date(2024, 2, 1)
    for start, end in [("2024-02-02", "2024-02-01"), ("2024-02-30", "2024-03-01"), ("01-02-2024", "2024-03-01"),
                       (None, "2024-03-01"), ("2024-01-01", None), ("2024-01-01", "2024-13-01")]:
        with pytest.raises(ValueError):
            parse_range_bounds(start, end)


def test_json_object_check(spark):
    # Made-up bodies for the test, including deliberately broken JSON.
    bodies = ['{"a":1}', "{}", " {} \t\n", "[]", "null", '"s"', "12", "", "  ", '{"a":', '{"a":1} junk', '[{"a":1}]', None]
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [r.ok for r in df.select(is_json_object(F.col("b")).alias("ok")).collect()]
    assert got == [True, True, True, False, False, False, False, False, False, False, False, False, False]


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        assert df.select(utc_date(F.col("t")).alias("d")).first().d == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_json_object_rejects_near_misses(spark):
    # Broken lines made up for the test.
    bodies = ['{"a":1}{"b":2}', '{"a":1}}', "{'a':1}", '{"a":"x\ty"}', ' {"a":1}\n', "[]", "null", "", None]
    df = spark.createDataFrame(list(enumerate(bodies)), "n int, b string")
    got = [r.ok for r in df.select("n", is_json_object(F.col("b")).alias("ok")).orderBy("n").collect()]
    assert got == [False, False, False, False, True, False, False, False, False]
