"""Physical plans: pushed filters, pruned scans, no Python evaluation, partial top-k, partition pruning."""

import pytest

from encounter_analytics.operators import filter_date_range
from encounter_analytics.plans import landing_jobs, visit_jobs
from encounter_analytics.sources import read_visits

from conftest import data_dir


def plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_range_filter_reaches_the_scan(spark, capsys):
    text = plan(visit_jobs.run_patients_per_doctor(spark, data_dir("sf0.01")), capsys)
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2024), LessThanOrEqual(year,2024)" in text
    assert "ReadSchema: struct<doctor_name:string,year:int,month:int,day:int>" in text


@pytest.mark.parametrize(
    "job",
    [getattr(visit_jobs, n) for n in dir(visit_jobs) if n.startswith("run_") and n != "run_dedupe_replayed_visits"],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, capsys, job):
    text = plan(job(spark, data_dir("sf0.001")), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_top_k_limits_before_the_shuffle(spark, capsys):
    text = plan(visit_jobs.run_top_doctors_per_faculty(spark, data_dir("sf0.01")), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_one_is_a_plain_aggregate(spark, capsys):
    text = plan(visit_jobs.run_most_common_disease(spark, data_dir("sf0.01")), capsys)
    assert "Window" not in text and text.count("HashAggregate") >= 4


def test_written_table_prunes_partitions(spark, capsys):
    table = landing_jobs.run_backfill_visits_by_landing_date(spark, data_dir("sf0.001"))
    path = table.inputFiles()[0].split("/year=")[0]
    visits = filter_date_range(read_visits(spark, path, ["faculty", "year", "month", "day"]), "2024-01-01", "2024-03-31")
    text = plan(visits, capsys)
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text
    assert visits.count() == table.where("year = 2024 AND month <= 3").count()


ROW_LEVEL_JOBS = {"run_aged_diagnosed_visits", "run_visits_in_range", "run_service_occurrences", "run_dedupe_replayed_visits"}


@pytest.mark.parametrize(
    "job",
    [getattr(visit_jobs, n) for n in dir(visit_jobs) if n.startswith("run_") and n not in ROW_LEVEL_JOBS],
    ids=lambda f: f.__name__,
)
def test_aggregates_combine_before_shuffling(spark, job):
    # A key holding a third of all rows is collapsed by the map-side partial
    # aggregate, so each task ships at most one row per key.
    text = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # A partial aggregate shows as partial_ functions, or (for distinct) as a
    # second aggregate node below the exchange.
    aggregates = text.count("HashAggregate(") + text.count("SortAggregate(")
    assert "partial_" in text or aggregates >= 2
