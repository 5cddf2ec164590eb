"""Schemas of the landed messages, the flat visit table and the request log.

The message schema is declared rather than inferred so that a stream can start
on an empty landing folder and so that the JSON parser only materialises the
fields the visit table needs. ``name`` is declared as a string because it holds
an array of name objects for people and a plain string for places; the JSON
reader then keeps arrays as their compact JSON text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RESOURCE_SCHEMA = StructType(
    [
        StructField("subscriberId", StringType()),
        StructField("identifier", ArrayType(StructType([StructField("value", StringType())]))),
        StructField("name", StringType()),
        StructField("gender", StringType()),
        StructField("birthDate", StringType()),
        StructField("address", ArrayType(StructType([StructField("text", StringType())]))),
        StructField("reasonCode", ArrayType(StructType([StructField("text", StringType())]))),
        StructField("requester", StructType([StructField("display", StringType())])),
        StructField("code", StringType()),
    ]
)

BUNDLE_SCHEMA = StructType(
    [StructField("entry", ArrayType(StructType([StructField("resource", RESOURCE_SCHEMA)])))]
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField(
            "transactions", StructType([StructField("entry", ArrayType(BUNDLE_SCHEMA))])
        ),
    ]
)

# The resource field each visit data column is read from.
RESOURCE_FIELD_OF = {
    "subscriber_id": "subscriberId",
    "patient_id": "identifier",
    "medical_record": "identifier",
    "patient_name": "name",
    "gender": "gender",
    "birth_date": "birthDate",
    "address": "address",
    "doctor_name": "name",
    "faculty": "name",
    "room": "name",
    "hospital_name": "name",
    "diagnosis": "reasonCode",
    "requester": "requester",
    "services": "code",
}


def bundle_schema_for(columns: list[str] | None = None) -> StructType:
    """The bundle schema narrowed to the resource fields that the given visit columns read.

    Each field is counted on its own (the k-th non-NULL ``name``, the first
    ``identifier`` and so on), so leaving other fields out never changes a
    value; it only saves the parser work.
    """
    if columns is None:
        return BUNDLE_SCHEMA
    wanted = {RESOURCE_FIELD_OF[c] for c in columns if c in RESOURCE_FIELD_OF}
    resource = StructType([f for f in RESOURCE_SCHEMA.fields if f.name in wanted] or RESOURCE_SCHEMA.fields[:1])
    return StructType([StructField("entry", ArrayType(StructType([StructField("resource", resource)])))])


# A message with its bundles left as JSON text. Every bundle is parsed by itself, so one
# that is not what it should be cannot take the others of its message with it.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("transactions", StructType([StructField("entry", ArrayType(StringType()))])),
    ]
)

# Patient id that the hospitals send for people whom they could not identify.
UNIDENTIFIED_PATIENT = "P999999999999"

# The 15 data columns of a visit, in table order, followed by the partition columns.
VISIT_DATA_COLUMNS = [
    "id",
    "subscriber_id",
    "patient_id",
    "medical_record",
    "patient_name",
    "gender",
    "birth_date",
    "address",
    "doctor_name",
    "faculty",
    "room",
    "hospital_name",
    "diagnosis",
    "requester",
    "services",
]
PARTITION_COLUMNS = ["year", "month", "day"]
VISIT_COLUMNS = VISIT_DATA_COLUMNS + PARTITION_COLUMNS

VISIT_SCHEMA = StructType(
    [
        StructField(c, ArrayType(StringType()) if c == "services" else StringType())
        for c in VISIT_DATA_COLUMNS
    ]
    + [StructField(c, IntegerType()) for c in PARTITION_COLUMNS]
)

LANDING_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("landed_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

REPORT_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("report", StringType()),
        StructField("startdate", StringType()),
        StructField("enddate", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

STORED_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source_file", StringType()),
        StructField("line", StringType()),
    ]
)
