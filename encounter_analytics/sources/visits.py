"""Reading and writing the date-partitioned visit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encounter_analytics.schemas import PARTITION_COLUMNS, VISIT_COLUMNS, VISIT_SCHEMA


def read_visits(spark: SparkSession, source: str, columns: list[str] | None = None) -> DataFrame:
    """Scan the visit table from a Parquet path or a catalog table name.

    Reports select only the columns they use, and Catalyst prunes the scan to
    them; ``columns`` narrows the projection explicitly when given. Paths are
    read with the declared visit schema, so no file footer is read to
    discover it.
    """
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.schema(VISIT_SCHEMA).parquet(source)
    else:
        df = spark.table(source)
    return df.select(*(columns or VISIT_COLUMNS))


def write_partitioned(df: DataFrame, target: str, mode: str = "append", table: bool = False) -> None:
    """Write rows partitioned by ``year, month, day`` to a Parquet path or catalog table.

    Rows are rebalanced on the partition columns first: adaptive execution
    splits days that are too large and merges small ones, so each day gets a
    few well-sized files instead of one file per task and day.
    """
    writer = (
        df.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode(mode)
        .format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
    )
    if table:
        writer.saveAsTable(target)
    else:
        writer.save(target)


def append_visits(visits: DataFrame, target: str, table: bool = False) -> None:
    """Append visits to the partitioned table, creating it on the first write."""
    write_partitioned(visits.select(*VISIT_COLUMNS), target, mode="append", table=table)


def replace_days(rows: DataFrame, target: str) -> None:
    """Replace the days of a partitioned table that ``rows`` has, leaving all other days' files alone.

    ``target`` is a Parquet path partitioned by ``year, month, day``. The new files are complete before the
    old ones go; after an interruption the same call finishes the replacement.
    """
    (
        rows.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(target)
    )
