"""Streaming into a named table that may already hold rows from elsewhere.

Spark's file sink keeps its own list of files and would hide older rows of the table. Here each
micro-batch instead fills partitions of its own: below ``year, month, day`` the table is
partitioned by ``batch``, which names the stream and the micro-batch. A micro-batch that is repeated
after a failure replaces its own partitions, so its rows are stored once, and rows of other batches,
streams and earlier loads are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encounter_analytics.schemas import PARTITION_COLUMNS, VISIT_COLUMNS

BATCH = "batch"
_PARTITIONS = [*PARTITION_COLUMNS, BATCH]


def create_visit_table(visits: DataFrame, name: str, path: str | None = None, batch: str = "initial") -> None:
    """Create the named table from visits; later streams append to it. ``path`` sets where its files lie."""
    rows = visits.select(*VISIT_COLUMNS, F.lit(batch).alias(BATCH)).hint("rebalance", *_PARTITIONS)
    writer = rows.write.format("parquet").partitionBy(*_PARTITIONS)
    (writer.option("path", path) if path else writer).saveAsTable(name)


def store_batch(visits: DataFrame, name: str, batch: str) -> None:
    """Store the rows of one batch in the named table; storing the same batch again changes nothing."""
    spark = visits.sparkSession
    if BATCH not in spark.table(name).columns:
        raise ValueError(f"table {name} has no partition column {BATCH!r}; make it with create_visit_table")
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        rows = visits.select(*VISIT_COLUMNS, F.lit(batch).alias(BATCH)).hint("rebalance", *_PARTITIONS)
        rows.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(setting, before)


def append_to_table(visits: DataFrame, name: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start appending a stream of visits to the named table, every micro-batch exactly once.

    The stream's own id, which its checkpoint keeps across restarts, is part of every batch name. A new
    checkpoint is a new stream and never replaces what an earlier one stored.
    """

    def store(batch: DataFrame, number: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        store_batch(batch, name, f"{stream}-{number}")

    writer = visits.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
