"""Text pieces shared by the corpus operators, as native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    spaced = F.coalesce(text, F.lit(""))
    for other in "\t\n\x0b\f\r":  # splitting at one plain character is several times faster than at a pattern
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def lines_of(text: Column) -> Column:
    """The line-feed separated lines of a text; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed a single time, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)
