"""Service labels.

A visit stores the display text of every service resource, in order. Reports
count labels: each non-NULL element with its double quotes removed. Commas are
part of a label, so lists are never split on them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_services(services: Column) -> Column:
    """Clean labels of a service list: NULL elements dropped, double quotes removed.

    A NULL list stays NULL and an empty (or all-NULL) list becomes empty.
    """
    return F.transform(F.array_compact(services), lambda s: F.replace(s, F.lit('"'), F.lit("")))


def service_labels(services: Column, keep_empty: bool = True) -> Column:
    """Labels to count for one visit.

    With ``keep_empty`` a visit whose list is empty or all NULL yields the single
    label ``''``, as the reporting convention counts such visits under an empty
    service name. A NULL list yields NULL either way.
    """
    labels = normalize_services(services)
    if not keep_empty:
        return labels
    return F.when(F.size(labels) == 0, F.array(F.lit(""))).otherwise(labels)


def listed_service_count(services: Column) -> Column:
    """Number of non-NULL elements of a service list; NULL for a NULL list."""
    return F.when(services.isNotNull(), F.size(F.array_compact(services)))


def service_rows(services: Column, floor: int = 1) -> Column:
    """Rows a visit contributes once its services are exploded.

    Each listed service is one row; a visit with a NULL, empty or all-NULL list
    still contributes ``floor`` rows (1 when empty visits are kept, else 0).
    """
    return F.greatest(F.coalesce(listed_service_count(services), F.lit(0)), F.lit(floor))
