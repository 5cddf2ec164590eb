"""DataFrame -> DataFrame operators: parsing, flattening, filtering, exploding, ranking."""

from encounter_analytics.operators.bundles import (
    explode_bundles,
    flatten_bundles,
    lines_to_visits,
    parse_messages,
    stamp_ingest_date,
    stamp_landing_date,
)
from encounter_analytics.operators.filters import filter_aged_diagnosed, filter_date_range, with_age
from encounter_analytics.operators.services import explode_services
from encounter_analytics.operators.totals import attach_group_totals

__all__ = [
    "attach_group_totals",
    "explode_bundles",
    "explode_services",
    "filter_aged_diagnosed",
    "filter_date_range",
    "flatten_bundles",
    "lines_to_visits",
    "parse_messages",
    "stamp_ingest_date",
    "stamp_landing_date",
    "with_age",
]
