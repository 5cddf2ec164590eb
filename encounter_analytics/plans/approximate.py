"""Reports answered with bounded-error estimates instead of exact, order-dependent results.

Estimates use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna for quantiles), which combine map-side like any aggregate and
keep per-group state at a fixed size however large the group grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encounter_analytics.operators.filters import filter_aged_diagnosed
from encounter_analytics.operators.services import explode_services

# Relative standard deviation of the distinct-count sketch (1% -> 5% is five sigma).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_per_faculty(visits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL patient ids per non-NULL faculty."""
    return (
        visits.where(F.col("faculty").isNotNull())
        .groupBy("faculty")
        .agg(F.approx_count_distinct("patient_id", rsd).alias("patients_estimate"))
    )


def approx_median_age_by_diagnosis(
    visits: DataFrame, as_of: dt.date | str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimated median age per diagnosis (an observed age), with the exact row count ``n``."""
    return (
        filter_aged_diagnosed(visits, as_of)
        .groupBy("diagnosis")
        .agg(
            F.percentile_approx("age", 0.5, accuracy).cast("int").alias("median_age"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def frequent_services(visits: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Listed services making up at least ``min_share`` of all service occurrences.

    Occurrences are counted per label with partial aggregation; the grand
    total is a scalar subquery over the same counts, so no global window or
    single-partition step is involved. The counts are exact, which is within
    any error bound an estimate would be held to.
    """
    counts = explode_services(visits.select("services"), keep_empty=False).groupBy("service").agg(
        F.count(F.lit(1)).alias("total_estimate")
    )
    grand_total = counts.agg(F.sum("total_estimate")).scalar()
    return counts.where(F.col("total_estimate") >= F.lit(min_share) * grand_total)
