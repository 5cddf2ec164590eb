"""Running aggregates over streams, with state kept in the checkpoint.

Each aggregate runs in update mode: a micro-batch emits only the keys it
changed, to an update log (see ``sinks``). State lives in the checkpoint's
state store, so a restarted query continues its counts instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encounter_analytics.functions.json_text import is_json_object
from encounter_analytics.operators.bundles import lines_to_visits
from encounter_analytics.operators.services import explode_services
from encounter_analytics.streaming.sinks import update_log_writer


def start_update_log(aggregated: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a streaming aggregate that writes its changed rows to an update log at ``path``."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(update_log_writer(path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def patients_per_faculty_counts(visits: DataFrame) -> DataFrame:
    """Running visit rows per non-NULL faculty."""
    return visits.where(F.col("faculty").isNotNull()).groupBy("faculty").agg(
        F.count(F.lit(1)).alias("patient_count")
    )


def lines_per_hour(lines: DataFrame, late_after: str | None = None) -> DataFrame:
    """Lines and bad lines per whole UTC hour of landing.

    With ``late_after`` (for example ``"1 day"``) the event-time watermark
    trails the newest landing time seen by that much: lines landing further
    behind are dropped and finished hours leave the state store.
    """
    if late_after:
        lines = lines.withWatermark("landed_at", late_after)
    return lines.groupBy(F.window("landed_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~is_json_object(F.col("body"))).alias("bad_lines"),
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "lines",
        "bad_lines",
    )


def service_counts_from_lines(lines: DataFrame) -> DataFrame:
    """Running service label occurrences from landed lines (empty lists count under '')."""
    visits = lines_to_visits(lines.select("body"), columns=["services"])
    return explode_services(visits.select("services"), keep_empty=True).groupBy("service").agg(
        F.count(F.lit(1)).alias("total")
    )
