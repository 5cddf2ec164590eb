"""Checks and lookups on raw JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def person_name(json_text: Column) -> Column:
    """Text of the first entry of a JSON array of names; NULL for a plain string."""
    return F.get_json_object(json_text, "$[0].text")


def is_json_object(body: Column) -> Column:
    """True when the text is exactly one JSON object (and not an array, scalar or fragment).

    ``json_object_keys`` is NULL for arrays and scalars. The text must also be one
    element of an array that ends right after it, which rejects text after the
    object; single quotes and raw control characters are not JSON.
    """
    elements = F.from_json(
        F.concat(F.lit("["), body, F.lit(",0]")), "array<string>", {"allowSingleQuotes": "false"}
    )
    return F.coalesce(F.json_object_keys(body).isNotNull() & (F.size(elements) == 2), F.lit(False))
