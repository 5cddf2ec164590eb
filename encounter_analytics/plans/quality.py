"""Data-quality reports on the visit table: NULL profile, unreadable birth dates, replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from encounter_analytics.functions.ages import age_band, birth_date_reading
from encounter_analytics.functions.services import listed_service_count
from encounter_analytics.schemas import VISIT_COLUMNS
from encounter_analytics.workspace import new_run_dir


def visit_null_profile(visits: DataFrame) -> DataFrame:
    """One row per column: NULL count, empty count ('' or the empty list; 0 for numbers), all rows.

    A single aggregation pass computes every count; the one result row is then
    turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for field in visits.schema.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{field.name}__null"))
        if isinstance(field.dataType, StringType):
            empty = F.count_if(c == "")
        elif isinstance(field.dataType, ArrayType):
            empty = F.count_if(F.size(c) == 0)
        else:
            empty = F.lit(0).cast("long")
        aggs.append(empty.alias(f"{field.name}__empty"))
    one = visits.agg(*aggs)
    profile = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"{f.name}__null").alias("null_count"),
                F.col(f"{f.name}__empty").alias("empty_count"),
            )
            for f in visits.schema.fields
        ]
    )
    return one.select(F.inline(profile), "rows")


def birth_date_ages(visits: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each distinct non-NULL birth-date text read as a birth date, an age and an age band.

    Texts are made distinct first, so parsing runs once per text, not per visit.
    """
    texts = visits.where(F.col("birth_date").isNotNull()).select("birth_date").distinct()
    reading = birth_date_reading(F.col("birth_date"), as_of)
    return texts.select(
        "birth_date",
        reading.getField("birth").alias("birth"),
        reading.getField("age").alias("age"),
    ).withColumn("band", age_band(F.col("age")))


def unparsed_birth_dates(visits: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Birth-date texts (NULL included) that give no age, with the visit rows carrying each."""
    counts = visits.groupBy("birth_date").agg(F.count(F.lit(1)).alias("visits"))
    age = birth_date_reading(F.col("birth_date"), as_of).getField("age")
    return counts.where(age.isNull()).select("birth_date", "visits")


def services_per_visit_histogram(visits: DataFrame) -> DataFrame:
    """Visits per number of listed services (NULL lists form their own row)."""
    return (
        visits.select(listed_service_count(F.col("services")).cast(IntegerType()).alias("n_services"))
        .groupBy("n_services")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def split_by_copies(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The visits in two parts: rows that surely have no copy, and the few that may have one.

    Only a hash of each row is shuffled and kept in memory to tell them apart. The hashes found twice are
    written once under the session's checkpoint directory, so that their true size decides how they are joined.
    """
    spark, folder = visits.sparkSession, new_run_dir(visits.sparkSession, "repeated_rows")
    rows = visits.select(*VISIT_COLUMNS, F.xxhash64(*VISIT_COLUMNS).alias("_hash"))
    hashes = rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash")
    hashes.write.mode("errorifexists").parquet(folder)
    twice = spark.read.schema(hashes.schema).parquet(folder)
    return tuple(rows.join(twice, "_hash", how).select(*VISIT_COLUMNS) for how in ("left_anti", "left_semi"))


def duplicate_visit_rows(visits: DataFrame) -> DataFrame:
    """Rows stored two or more times (all columns equal, NULL matching NULL), with their copies.

    Whole rows are compared only where their hashes agree. Copies within a task are counted before the
    shuffle, so a row replayed very often stays cheap.
    """
    _, repeated = split_by_copies(visits)
    return (
        repeated.groupBy(*VISIT_COLUMNS)
        .agg(F.count(F.lit(1)).cast(LongType()).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def distinct_visit_rows(visits: DataFrame) -> DataFrame:
    """Each distinct visit row exactly once, columns unchanged; rows without a copy are not shuffled."""
    single, repeated = split_by_copies(visits)
    return single.unionByName(repeated.distinct())
