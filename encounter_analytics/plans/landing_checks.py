"""Checks on the landed message lines: bad lines, bundle shapes, file audit and resends.

All checks are narrow scans plus at most one aggregation. JSON is parsed with
native expressions (``json_object_keys``, ``from_json``, variants) on the
executors; only the field profile, which follows fields to any depth, reads it in Python.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encounter_analytics.functions.dates import parse_date_header, utc_date
from encounter_analytics.functions.json_text import is_json_object
from encounter_analytics.operators.bundles import bundle_texts, bundles_of, explode_bundles, parse_message, parse_messages
from encounter_analytics.schemas import MESSAGE_SCHEMA

# Functions that run in Python workers travel with the job, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_JSON_OBJECT = "not_json_object"
NO_BUNDLES = "no_bundles"

_FOLDER_DATE = r"(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(/|$)"


def quarantine_reason(body: F.Column) -> F.Column:
    """Why a line gives no visits: 'not_json_object', 'no_bundles', or NULL for a good line."""
    bundles = bundles_of(parse_message(body))
    return (
        F.when(~is_json_object(body), F.lit(NOT_JSON_OBJECT))
        .when(bundles.isNull() | (F.size(bundles) == 0), F.lit(NO_BUNDLES))
    )


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot yield visits, with the reason: ``line_id, source_file, line_no, reason, body``."""
    return (
        lines.withColumn("reason", quarantine_reason(F.col("body")))
        .where(F.col("reason").isNotNull())
        .select("line_id", "source_file", "line_no", "reason", "body")
    )


def explode_message_bundles(lines: DataFrame) -> DataFrame:
    """One row per bundle of each message line: ``line_id, bundle_index, id, n_resources``.

    ``n_resources`` is the length of the bundle's resource array, NULL when it has none.
    """
    entries = bundle_texts(F.col("bundle"))
    return explode_bundles(parse_messages(lines), keep=["line_id"]).select(
        "line_id",
        F.col("bundle_index").cast("int").alias("bundle_index"),
        "id",
        F.when(entries.isNotNull(), F.size(entries)).cast("int").alias("n_resources"),
    )


def folder_date(path: F.Column) -> F.Column:
    """The date written as ``yyyy/mm/dd`` folders in a path; NULL if there is none or it is invalid."""
    y = F.regexp_extract(path, _FOLDER_DATE, 2)
    m = F.regexp_extract(path, _FOLDER_DATE, 3)
    d = F.regexp_extract(path, _FOLDER_DATE, 4)
    return parse_date_header(F.when(y != "", F.concat_ws("-", y, m, d)))


def landing_file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, landings, bad lines, first landing time, folder date, days late."""
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line_no") == 1).alias("landings"),
        F.count_if(~is_json_object(F.col("body"))).alias("bad_lines"),
        F.min("landed_at").alias("first_landed_at"),
    )
    folder = folder_date(F.col("source_file"))
    return per_file.select(
        "source_file",
        "lines",
        "landings",
        "bad_lines",
        "first_landed_at",
        folder.alias("folder_date"),
        F.date_diff(utc_date(F.col("first_landed_at")), folder).cast("int").alias("days_late"),
    )


def resent_message_ids(lines: DataFrame) -> DataFrame:
    """Message ids found on two or more lines, with line count, distinct bodies and first line.

    Only lines that are one JSON object whose ``id`` is a JSON string count;
    the id is read as a variant so its JSON type is known without building a
    variant of the whole body. Distinct bodies are counted on the SHA-256
    digest of the text, computed map-side, so only 32-byte digests are
    shuffled instead of whole bodies. Lines are counted per (id, digest) first
    and then per id, so no row is duplicated for the distinct count.
    """
    id_value = F.from_json(F.col("body"), "id variant").getField("id")
    candidates = lines.where(is_json_object(F.col("body"))).select(
        "line_id",
        F.when(F.schema_of_variant(id_value) == "STRING", F.try_variant_get(id_value, "$", "string")).alias("id"),
        F.sha2(F.col("body"), 256).alias("body_key"),
    )
    per_body = (
        candidates.where(F.col("id").isNotNull())
        .groupBy("id", "body_key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_line_id"))
    )
    return (
        per_body.groupBy("id")
        .agg(
            F.sum("n").alias("line_count"),
            F.count(F.lit(1)).alias("distinct_bodies"),
            F.min("first_line_id").alias("first_line_id"),
        )
        .where(F.col("line_count") >= 2)
    )


def infer_message_schema(lines: DataFrame) -> DataFrame:
    """The nested schema inferred from every message line, set beside the declared one.

    The inferred schema is the merge of each line's JSON structure, computed as
    one distributed aggregate (``schema_of_variant_agg``) rather than a driver-side
    scan. One row: ``lines`` parsed, ``inferred_schema`` and ``declared_schema``
    as DDL text.
    """
    parsed = F.try_parse_json(F.col("body"))
    objects = lines.where(is_json_object(F.col("body"))).select(parsed.alias("message"))
    return objects.agg(
        F.count(F.lit(1)).alias("lines"),
        F.schema_of_variant_agg("message").alias("inferred_schema"),
    ).withColumn("declared_schema", F.lit(MESSAGE_SCHEMA.simpleString()))


_JSON_TYPES = {dict: "object", list: "list", str: "string", bool: "boolean", type(None): "null"}


def message_fields(message: dict) -> Iterator[tuple[str, str]]:
    """Path and type of every value inside a message; ``[]`` stands for the elements of a list."""
    open_values = [("", message)]
    while open_values:
        path, value = open_values.pop()
        if path:
            yield path, _JSON_TYPES.get(type(value), "number")
        if isinstance(value, dict):
            open_values += [(f"{path}.{name}" if path else name, inner) for name, inner in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", inner) for inner in value]


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines as one row per path and type with the batch's counts and landing times."""
    for batch in batches:
        found: dict[tuple[str, str], list] = {}
        for landed_at, body in zip(batch.column("landed_at").to_pylist(), batch.column("body").to_pylist()):
            seen = set()
            for field in message_fields(json.loads(body, strict=False)):
                row = found.setdefault(field, [0, 0, landed_at, landed_at])
                row[1] += 1
                if field not in seen:
                    seen.add(field)
                    row[0] += 1
                    row[2], row[3] = min(row[2], landed_at), max(row[3], landed_at)
        rows = [(path.encode("utf-8", "replace").decode(), kind, *row) for (path, kind), row in found.items()]
        types = [pa.string(), pa.string(), *[pa.int64()] * 4]
        columns = zip(*rows) if rows else [()] * len(types)
        names = ["path", "type", "lines", "occurrences", "first", "last"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def message_field_profile(lines: DataFrame) -> DataFrame:
    """Every field that messages hold, at any depth, by path and type: how often, and landed from when to when.

    ``lines`` counts the lines with such a value, ``occurrences`` the values. Only lines that are one JSON object
    count. Tasks send one row per field and batch, however many lines they read.
    """
    good = lines.where(is_json_object(F.col("body"))).select(F.unix_micros("landed_at").alias("landed_at"), "body")
    parts = good.mapInArrow(_profile_batches, "path string, type string, lines long, occurrences long, first long, last long")
    return parts.groupBy("path", "type").agg(
        F.sum("lines").alias("lines"),
        F.sum("occurrences").alias("occurrences"),
        F.timestamp_micros(F.min("first")).alias("first_landed_at"),
        F.timestamp_micros(F.max("last")).alias("last_landed_at"),
    )
