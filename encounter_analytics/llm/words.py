"""Words of a text, and small helpers for native array expressions.

A word is a maximal run of characters other than space and the controls tab to
carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def plain_spaces(text: Column) -> Column:
    """The text with each tab, line end, vertical tab and form feed turned into a space; '' for null."""
    text = F.coalesce(text, F.lit(""))
    for control in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(control), F.lit(" "))
    return text


def words_of(text: Column) -> Column:
    """All words of a text in order; no words for a null text."""
    return F.array_remove(F.split(plain_spaces(text), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it.

    Inside a lambda, a plain expression would be evaluated again for every element.
    """
    return F.transform(F.array(value), body)[0]


def double_array(values: list[float]) -> Column:
    """A constant array of doubles, sent as one text and folded into a literal by the optimizer."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")
