"""Exploding service lists into one row per service occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encounter_analytics.functions.services import service_labels


def explode_services(visits: DataFrame, keep_empty: bool = True, outer: bool = False) -> DataFrame:
    """One row per service label occurrence, in a ``service`` column.

    With ``keep_empty`` a visit whose list is empty or all NULL gives one row
    with service ``''``. A NULL list gives no row, or one row with a NULL
    service when ``outer`` is set.
    """
    labels = service_labels(F.col("services"), keep_empty)
    explode = F.explode_outer if outer else F.explode
    return visits.withColumn("service", explode(labels)).drop("services")
