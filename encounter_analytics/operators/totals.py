"""Attaching group totals to grouped counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encounter_analytics.functions.math import share_of_total


def attach_group_totals(
    counts: DataFrame,
    group: list[str],
    measure: str = "patient_count",
    total: str = "total_patients",
    share: str | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Add each group's summed ``measure`` (and optionally the row's share of it).

    The totals are a second aggregate over the already-aggregated counts,
    joined back on the group key. Spark broadcasts the totals when their
    measured size is under the broadcast threshold and falls back to a shuffle
    join otherwise; ``bounded`` asserts the group key has a handful of values
    (such as age bands), which makes an explicit broadcast safe.
    """
    totals = counts.groupBy(*group).agg(F.sum(measure).alias(total))
    if bounded:
        totals = F.broadcast(totals)
    out = counts.join(totals, on=group, how="inner")
    if share:
        out = out.withColumn(share, share_of_total(F.col(measure), F.col(total)))
    return out
