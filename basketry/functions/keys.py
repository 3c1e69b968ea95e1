"""Column expressions that normalise the join keys of the raw feeds.

All of them are built from Spark's JVM-side functions, so they stay inside
whole-stage code generation and never raise on dirty text (ANSI-safe).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def outlet_key_int(col: str | Column) -> Column:
    """Outlet key read as a number and truncated to an integer.

    The till feed spells one outlet as ``070961``, ``70961`` or ``70961.0``;
    all three give 70961. Text that is not a number (``X70961``) or NULL
    gives NULL, so it matches nothing in an equi-join.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("decimal(38,6)").try_cast("bigint")


def card_key(col: str | Column) -> Column:
    """Card key of ``card_links`` with its one-character prefix removed.

    The whole rest of the key is kept, however long it is.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 2, 2147483647)


def region_matches(col: str | Column, region: str) -> Column:
    """Region test that ignores case on both sides (no trimming)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c) == F.lit(region.lower())


def in_sentinels(col: str | Column, sentinels) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(list(sentinels))
