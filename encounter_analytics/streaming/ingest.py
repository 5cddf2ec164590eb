"""Streaming ingest: landed message lines in, partitioned visit table out.

The stream parses each line with the declared message schema (no inference
pass, so it can start on an empty folder), explodes bundles, flattens them and
stamps the ingest date. Unparseable lines simply yield no rows, so a bad line
never stops the stream. The file sink appends by ``year, month, day`` and its
checkpoint records which input files each micro-batch consumed, so a restart
resumes where the last committed batch ended and never writes a batch twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from encounter_analytics.operators.bundles import lines_to_visits, stamp_ingest_date
from encounter_analytics.schemas import PARTITION_COLUMNS, VISIT_COLUMNS


def visits_from_lines(lines: DataFrame, ingest_date: dt.date | str | None = None) -> DataFrame:
    """Flattened, date-stamped visit rows from a (streaming or batch) frame of lines."""
    return stamp_ingest_date(lines_to_visits(lines), ingest_date).select(*VISIT_COLUMNS)


def ingest_stream(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    ingest_date: dt.date | str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending visits flattened from a stream of lines to a partitioned Parquet table.

    With ``available_now`` the query processes every line present and stops;
    otherwise it keeps running on ``processing_time`` (or as fast as possible).
    """
    writer = (
        visits_from_lines(lines, ingest_date)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(target)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Block until an available-now query has processed everything, re-raising its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query
