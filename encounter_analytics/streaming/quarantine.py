"""Diverting lines that cannot yield visits to a quarantine table while lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from encounter_analytics.plans.landing_checks import quarantine_malformed_lines


def quarantine_stream(lines: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending malformed lines, with their reason, to a Parquet quarantine table."""
    writer = (
        quarantine_malformed_lines(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)
