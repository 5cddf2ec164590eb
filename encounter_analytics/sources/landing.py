"""Landed message lines: batch and streaming readers.

Landed data is line-delimited JSON, one message per line. It is read either as
files of text lines or as a table of lines with their landing metadata
(``line_id, source_file, line_no, landed_at, body``). Both give a ``body``
string column that the flattening operators parse with the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encounter_analytics.operators.bundles import parse_messages
from encounter_analytics.schemas import LANDING_LINE_SCHEMA


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of landed JSON-lines files as messages: ``source_file, body, message``.

    ``message`` is what ``explode_bundles`` takes; it is NULL for a line that is not one JSON object.
    """
    return parse_messages(read_landed_text(spark, path))


def read_landed_text(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of landed JSON-lines files as raw lines: ``source_file, body``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("body")
    )


def read_landing_lines(spark: SparkSession, source: str) -> DataFrame:
    """Batch scan of the landing-lines table (Parquet path, read with the declared schema, or catalog table)."""
    if "/" in source or source.endswith(".parquet"):
        return spark.read.schema(LANDING_LINE_SCHEMA).parquet(source)
    return spark.table(source)


def stream_landed_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream newly landed JSON-lines files as raw lines in a ``body`` column."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).withColumnRenamed("value", "body")


def stream_messages(spark: SparkSession, path: str) -> DataFrame:
    """Stream newly landed JSON-lines files as messages: ``body, message``."""
    return parse_messages(stream_landed_text(spark, path))


def stream_landing_lines(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream landing-line rows from Parquet files arriving in ``folder``.

    ``file_pattern`` restricts the stream to matching file names, so a folder
    holding other tables can still be watched.
    """
    reader = spark.readStream.schema(LANDING_LINE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def latest_landing(lines: DataFrame) -> DataFrame:
    """Each line of each landed file once: where a file landed again, the line that landed last.

    Of lines that landed at the same time, the one with the greatest ``line_id`` is kept.
    """
    newest = F.max_by(F.struct("line_id", "landed_at", "body"), F.struct("landed_at", "line_id")).alias("line")
    return lines.groupBy("source_file", "line_no").agg(newest).select("line.line_id", "source_file", "line_no", "line.landed_at", "line.body")
