"""Array and struct helpers used to flatten a bundle's resources.

A bundle is an ordered list of heterogeneous resources, so every visit field is
"the k-th resource that carries this field". These helpers express that with
native array expressions, which stay in the JVM and never fail on short arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pluck_field(array: Column, path: str) -> Column:
    """Project a (dotted) struct field across an array of structs, keeping positions."""
    out = array
    for part in path.split("."):
        out = out.getField(part)
    return out


def compact_values(array: Column) -> Column:
    """Drop NULL elements of an array, keeping the order of the rest."""
    return F.array_compact(array)


def nth_value_present(array: Column, k: int) -> Column:
    """The k-th (0-based) non-NULL element of an array; NULL when there are fewer."""
    return F.get(compact_values(array), k)


def first_coding_displays(codes: Column) -> Column:
    """For every non-NULL code, given as JSON text, the display of its first coding (NULL when it has none)."""
    return F.transform(compact_values(codes), lambda c: F.get_json_object(c, "$.coding[0].display"))
