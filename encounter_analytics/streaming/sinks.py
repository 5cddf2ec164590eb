"""Sinks for streaming results.

Appended rows (flattened visits, quarantined lines) go to Spark's file sink,
whose metadata log makes each micro-batch visible exactly once. Running
aggregates change with every batch, so they go to an *update log*: each
micro-batch writes the rows it changed to its own ``batch_id=N`` folder,
overwriting that folder if the batch is ever replayed after a failure. The
current value of every key is the row from its newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def update_log_writer(path: str):
    """A ``foreachBatch`` function writing each batch's updated rows to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current rows of an update log: per key, the row written by the newest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("row")
    )
    return newest.select(*keys, *[F.col(f"row.{c}").alias(c) for c in values])
