"""Column -> Column functions: native Spark expressions used by the operators and reports."""
from encounter_analytics.functions.arrays import (
    compact_values,
    first_coding_displays,
    nth_value_present,
    pluck_field,
)
from encounter_analytics.functions.dates import (
    date_range_condition,
    ingest_date,
    parse_date_bound,
    parse_date_header,
    parse_range_bounds,
    utc_date,
)
from encounter_analytics.functions.json_text import is_json_object, person_name
from encounter_analytics.functions.services import (
    listed_service_count,
    normalize_services,
    service_labels,
    service_rows,
)

__all__ = [
    "compact_values",
    "date_range_condition",
    "first_coding_displays",
    "ingest_date",
    "is_json_object",
    "listed_service_count",
    "normalize_services",
    "nth_value_present",
    "parse_date_bound",
    "parse_date_header",
    "parse_range_bounds",
    "person_name",
    "pluck_field",
    "service_labels",
    "service_rows",
    "utc_date",
]
