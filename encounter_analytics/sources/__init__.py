"""Sources and sinks: landed lines, the visit table and the request log."""

from encounter_analytics.sources.landing import (
    latest_landing,
    read_landed_text,
    read_landing_lines,
    read_messages,
    stream_landed_text,
    stream_landing_lines,
    stream_messages,
)
from encounter_analytics.sources.visits import append_visits, read_visits, replace_days, write_partitioned

__all__ = [
    "append_visits",
    "latest_landing",
    "read_landed_text",
    "read_landing_lines",
    "read_messages",
    "read_visits",
    "replace_days",
    "stream_landed_text",
    "stream_landing_lines",
    "stream_messages",
    "write_partitioned",
]
