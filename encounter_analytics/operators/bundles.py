"""From landed message lines to flat visit rows.

``parse_messages`` finds the id and the bundles of each line's message;
``explode_bundles`` makes one row per bundle; ``flatten_bundles`` reads a bundle
with the declared schema and projects its resources into the visit columns;
``stamp_ingest_date`` adds the partition columns. All steps are narrow, so the whole chain runs as a
single pipelined stage with no shuffle, in batch and in streaming alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encounter_analytics.functions.arrays import compact_values, first_coding_displays, nth_value_present, pluck_field
from encounter_analytics.functions.dates import utc_date
from encounter_analytics.functions.json_text import is_json_object, person_name
from encounter_analytics.schemas import ENVELOPE_SCHEMA, VISIT_DATA_COLUMNS, bundle_schema_for


def parse_message(body: Column) -> Column:
    """The message id and bundle texts of a line, or NULL when the line is not exactly one JSON object."""
    return F.when(is_json_object(body), F.from_json(body, ENVELOPE_SCHEMA))


def parse_messages(lines: DataFrame, body: str = "body") -> DataFrame:
    """Add a ``message`` struct column parsed from the JSON text in ``body``."""
    return lines.withColumn("message", parse_message(F.col(body)))


def bundles_of(message: Column) -> Column:
    """The bundles of a message as JSON texts; NULL when missing or not an array."""
    return message.getField("transactions").getField("entry")


def explode_bundles(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per bundle, with the message ``id``, the bundle's 0-based index and its JSON text.

    Messages without bundles (unparsed, no ``transactions.entry``, or an empty
    array) give no rows. Columns named in ``keep`` are carried along.
    """
    carried = [F.col(c) for c in (keep or [])]
    return messages.select(
        *carried,
        F.col("message").getField("id").alias("id"),
        F.posexplode(bundles_of(F.col("message"))).alias("bundle_index", "bundle"),
    )


def bundle_texts(bundle: Column) -> Column:
    """The resource entries of a bundle as JSON texts; NULL when it has no entry array."""
    return F.from_json(bundle, "entry array<string>").getField("entry")


def bundle_entries(bundle: Column, columns: list[str] | None = None) -> Column:
    """The resource entries of a bundle, read with the declared schema.

    If one entry is not an object, the whole array fails to parse; only then is every
    entry parsed by itself.
    """
    schema = bundle_schema_for(columns)
    entry = schema["entry"].dataType.elementType
    return F.coalesce(
        F.from_json(bundle, schema).getField("entry"),
        F.transform(bundle_texts(bundle), lambda text: F.from_json(text, entry)),
    )


def flatten_bundle(entries: Column, columns: list[str] | None = None) -> list[Column]:
    """Visit data columns of one bundle's entries (message id excluded), in table order.

    ``f#k`` below means the k-th non-NULL value of field ``f`` among the
    bundle's resources. Names are positional: patient, doctor, hospital,
    faculty, room, so a missing name shifts every later one. ``columns``
    selects a subset of the data columns (all of them by default).
    """
    resources = pluck_field(entries, "resource")

    def field(name: str) -> Column:
        return resources.getField(name)

    def first_of(name: str) -> Column:
        return nth_value_present(field(name), 0)

    def names() -> Column:
        return compact_values(field("name"))

    def identifiers() -> Column:
        return compact_values(field("identifier"))

    builders = {
        "subscriber_id": lambda: first_of("subscriberId"),
        "patient_id": lambda: F.get(F.get(identifiers(), 0), 0).getField("value"),
        "medical_record": lambda: F.get(F.get(identifiers(), 1), 0).getField("value"),
        "patient_name": lambda: person_name(F.get(names(), 0)),
        "gender": lambda: first_of("gender"),
        "birth_date": lambda: first_of("birthDate"),
        "address": lambda: F.get(first_of("address"), 0).getField("text"),
        "doctor_name": lambda: person_name(F.get(names(), 1)),
        "faculty": lambda: F.get(names(), 3),
        "room": lambda: F.get(names(), 4),
        "hospital_name": lambda: F.get(names(), 2),
        "diagnosis": lambda: F.get(first_of("reasonCode"), 0).getField("text"),
        "requester": lambda: first_of("requester").getField("display"),
        "services": lambda: first_coding_displays(field("code")),
    }
    wanted = [c for c in VISIT_DATA_COLUMNS if c != "id" and (columns is None or c in columns)]
    return [builders[c]().alias(c) for c in wanted]


def flatten_bundles(bundles: DataFrame, keep: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Project exploded bundles into visit data columns (plus any ``keep`` columns)."""
    carried = [F.col(c) for c in (keep or [])]
    parsed = bundles.select(*carried, "id", bundle_entries(F.col("bundle"), columns).alias("entries"))
    return parsed.select(*carried, "id", *flatten_bundle(F.col("entries"), columns))


def stamp_ingest_date(df: DataFrame, ingest_date: dt.date | str | None = None) -> DataFrame:
    """Add ``year, month, day`` of a fixed ingest date, or of the current date when None.

    In a stream ``current_date()`` is evaluated per micro-batch, so each batch
    is stamped with the day it was written.
    """
    if ingest_date is None:
        day = F.current_date()
    else:
        day = F.lit(ingest_date if isinstance(ingest_date, dt.date) else dt.date.fromisoformat(ingest_date))
    return df.withColumns(
        {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}
    )


def stamp_landing_date(df: DataFrame, landed_at: str = "landed_at") -> DataFrame:
    """Add ``year, month, day`` of the UTC date on which each line landed."""
    day = utc_date(F.col(landed_at))
    return df.withColumns({"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)})


def lines_to_visits(
    lines: DataFrame, body: str = "body", keep: list[str] | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Parse, explode and flatten landed lines into visit data columns.

    Lines that are not one JSON object, or carry no bundles, give no rows;
    every bundle of a repeated line gives its rows again. With ``columns``
    only those data columns (and ``id``) are produced, and the JSON parser
    reads only the resource fields they need.
    """
    carried = keep or []
    bundles = explode_bundles(parse_messages(lines, body), keep=carried)
    out = [c for c in VISIT_DATA_COLUMNS if columns is None or c == "id" or c in columns]
    return flatten_bundles(bundles, keep=carried, columns=columns).select(*carried, *out)
