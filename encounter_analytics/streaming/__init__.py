"""Structured Streaming jobs: ingest, quarantine and running aggregates."""

from encounter_analytics.streaming.aggregates import (
    lines_per_hour,
    patients_per_faculty_counts,
    service_counts_from_lines,
    start_update_log,
)
from encounter_analytics.streaming.ingest import ingest_stream, run_until_caught_up, visits_from_lines
from encounter_analytics.streaming.quarantine import quarantine_stream
from encounter_analytics.streaming.sinks import latest_rows, update_log_writer
from encounter_analytics.streaming.tables import append_to_table, create_visit_table, store_batch

__all__ = [
    "append_to_table",
    "create_visit_table",
    "ingest_stream",
    "latest_rows",
    "lines_per_hour",
    "patients_per_faculty_counts",
    "quarantine_stream",
    "run_until_caught_up",
    "service_counts_from_lines",
    "start_update_log",
    "store_batch",
    "update_log_writer",
    "visits_from_lines",
]
