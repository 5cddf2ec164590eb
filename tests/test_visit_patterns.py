"""Reports that look at several visits or services together."""

import datetime as dt

from encounter_analytics.plans import history, reports
from encounter_analytics.schemas import UNIDENTIFIED_PATIENT
from encounter_analytics.sources import latest_landing


def stays(spark, *rows):
    """Invented visits as (faculty, patient, date)."""
    rows = [(f, p, d.year, d.month, d.day) for f, p, d in rows]
    return spark.createDataFrame(rows, "faculty string, patient_id string, year int, month int, day int")


def test_a_return_counts_up_to_the_thirtieth_day(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    visits = stays(
        spark,
        ("A", "on day 30", day(5)), (None, "on day 30", day(35)), ("A", "on day 31", day(5)), ("A", "on day 31", day(36)),
        ("B", "after the range", day(90)), ("C", "after the range", day(91)), ("A", "same day", day(1)), ("B", "same day", day(1)),
        ("A", "same day", day(1)), ("A", UNIDENTIFIED_PATIENT, day(1)), ("A", UNIDENTIFIED_PATIENT, day(2)), ("A", None, day(1)),
    )
    got = {r.faculty: (r.stays, r.returned, r.return_rate) for r in history.return_visits_per_faculty(visits, "2024-01-01", "2024-03-31").collect()}
    assert got == {"A": (4, 1, 0.25), "B": (2, 1, 0.5)}


def test_services_are_paired_once_per_visit(spark):
    lists = [["b", "a", 'a"', None], ["a", "b"], ["a"], [None], [], None, ["c", "", "b"]]
    visits = spark.createDataFrame([(x,) for x in lists], "services array<string>")
    got = {tuple(r)[:5]: r.lift for r in reports.services_ordered_together(visits).collect()}
    assert got == {("a", "b", 2, 3, 3): 8 / 9, ("", "c", 1, 1, 1): 4.0, ("", "b", 1, 1, 3): 4 / 3, ("b", "c", 1, 3, 1): 4 / 3}


def test_a_file_that_landed_again_replaces_its_lines(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [(1, "f", 1, at(1), "old"), (2, "f", 2, at(1), "kept"), (3, "f", 1, at(2), "new"), (4, "f", 1, at(2), "newest"), (5, "g", 1, at(1), "old")]
    lines = spark.createDataFrame(rows, "line_id long, source_file string, line_no int, landed_at timestamp, body string")
    assert sorted(r.line_id for r in latest_landing(lines).collect()) == [2, 4, 5]
