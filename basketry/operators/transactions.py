"""Cleaning of raw sales lines: window, customers, calendar, product, store, banner, margin.

Each step is a ``DataFrame -> DataFrame`` function built from Spark's own
joins and expressions. The fact table only ever meets two shuffles at scale:
the card map and the weekly costs both grow with the data, so Spark plans
them as shuffled joins (adaptive execution splits a hot card key); the
calendar, hierarchy and store tables are fixed-size dimensions that the
jobs materialise and broadcast after checking their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.keys import card_key, outlet_key_int
from basketry.operators.calendar import LINE_CALENDAR_COLUMNS
from basketry.params import SENTINEL_CUSTOMERS
from basketry.sources.schemas import TXN_COLUMNS

PRODUCT_COLUMNS = [
    "ITEM_NO",
    "ITEM_UOM_CD",
    "MASTER_ARTICLE",
    "LVL4_ID",
    "LVL3_ID",
    "LVL2_ID",
    "LVL1_ID",
]

COST_KEYS = ["YEAR_WK", "ITEM_NO", "NATIONAL_BANNER_DESC"]

CUSTOMER_COLUMNS = TXN_COLUMNS + ["CUSTOMER_CARD_ID"]
CALENDAR_STEP_COLUMNS = CUSTOMER_COLUMNS + LINE_CALENDAR_COLUMNS
CLEAN_COLUMNS = CALENDAR_STEP_COLUMNS + PRODUCT_COLUMNS
STORE_COLUMNS = CLEAN_COLUMNS + ["STORE_PHYSICAL_LOCATION_NO"]
BANNER_COLUMNS = STORE_COLUMNS + ["NATIONAL_BANNER_DESC"]
MARGIN_COLUMNS = BANNER_COLUMNS + ["PRICE_UNITS", "NET_PRICE", "E2E_MARGIN"]


def txn_window(
    lines: DataFrame,
    region: str | list[str] | None = None,
    start=None,
    end=None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Lines of one region inside an inclusive date range, optionally projected.

    Either bound may be None. ``columns`` defaults to the eleven sales-line
    columns; an empty list keeps every column. Repeated lines stay. The
    region and date predicates reach the Parquet scan.
    """
    cond = F.lit(True)
    if isinstance(region, (list, tuple)):
        cond = cond & F.col("REGION_DESC").isin(list(region))
    elif region is not None:
        cond = cond & (F.col("REGION_DESC") == F.lit(region))
    if start is not None:
        cond = cond & (F.col("CALENDAR_DT") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("CALENDAR_DT") <= F.lit(end))
    out = lines.where(cond)
    if columns is None:
        columns = TXN_COLUMNS
    return out.select(*columns) if columns else out


def txn_known_customers(lines: DataFrame, sentinels=SENTINEL_CUSTOMERS) -> DataFrame:
    """Drop lines of sentinel shoppers (no card, staff/test) and of NULL shoppers."""
    return lines.where(F.col("CUSTOMER_SK").isNotNull() & ~F.col("CUSTOMER_SK").isin(list(sentinels)))


def card_map(card_links: DataFrame) -> DataFrame:
    """Distinct (card key without its prefix, customer ID) pairs; NULL IDs kept."""
    return card_links.select(
        card_key("CUSTOMER_CARD_SK").alias("CUSTOMER_CARD_SK"), "CUSTOMER_CARD_ID"
    ).distinct()


def txn_with_customer(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Attach the customer ID through the card key; drop lines without one.

    ``cards`` is :func:`card_map`'s output. A key mapped to two IDs yields two
    rows, as the map says. The map grows with the data, so no broadcast is
    forced: Spark broadcasts it only while its estimated size is under the
    session threshold and shuffles otherwise.
    """
    ids = cards.where(F.col("CUSTOMER_CARD_ID").isNotNull()).select("CUSTOMER_CARD_SK", "CUSTOMER_CARD_ID")
    cols = lines.columns
    return lines.join(ids, "CUSTOMER_CARD_SK", "inner").select(*cols, "CUSTOMER_CARD_ID")


def txn_with_calendar(
    lines: DataFrame, ad_calendar: DataFrame, by: tuple[str, ...] = (), columns: list[str] = LINE_CALENDAR_COLUMNS
) -> DataFrame:
    """Pair each line with every repaired calendar row of its day; drop days the calendar lacks.

    ``by`` adds join keys, such as ``REGION_DESC`` when one calendar frame
    holds the calendars of several regions. ``columns`` are those to add.
    """
    cols = lines.columns
    keys = [*by, "CALENDAR_DT"]
    return lines.join(ad_calendar.select(*keys, *columns), keys, "inner").select(*cols, *columns)


def txn_with_product(
    lines: DataFrame,
    hierarchy: DataFrame,
    by: tuple[str, ...] = (),
    matched: str | None = None,
    columns: list[str] = PRODUCT_COLUMNS,
) -> DataFrame:
    """Add the item's resolved hierarchy (one row per ``ITEM_SK``); unknown items keep NULLs.

    ``by`` adds join keys, such as ``REGION_DESC`` for several regions'
    hierarchies; ``matched`` names an optional boolean column telling
    whether the item was found. ``columns`` are those to add.
    """
    cols = lines.columns
    keys = [*by, "ITEM_SK"]
    extra = [matched] if matched else []
    prod = hierarchy.select(*keys, *columns, *[F.lit(True).alias(m) for m in extra])
    out = lines.join(prod, keys, "left").select(*cols, *columns, *extra)
    return out.withColumn(matched, F.coalesce(matched, F.lit(False))) if matched else out


def store_map(outlets: DataFrame) -> DataFrame:
    """Distinct (integer outlet key, physical store) pairs of the outlet table."""
    return (
        outlets.select(
            outlet_key_int("RETAIL_OUTLET_LOCATION_SK").alias("_outlet_key"),
            "STORE_PHYSICAL_LOCATION_NO",
        )
        .where(F.col("_outlet_key").isNotNull())
        .distinct()
    )


def txn_with_store(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Map each line's outlet key to its physical store, comparing keys as integers.

    ``stores`` is :func:`store_map`'s output. Unmatched or unreadable keys
    keep the line once with a NULL store. Lines that carry the store column
    already come back unchanged.
    """
    cols = lines.columns
    if "STORE_PHYSICAL_LOCATION_NO" in cols:
        return lines
    return (
        lines.withColumn("_outlet_key", outlet_key_int("RETAIL_OUTLET_LOCATION_SK"))
        .join(stores, "_outlet_key", "left")
        .select(*cols, "STORE_PHYSICAL_LOCATION_NO")
    )


def store_latest(outlets: DataFrame) -> DataFrame:
    """Banner of each physical store's latest version (NULL store is one group).

    Latest ``VALID_FROM_DTTM`` wins, NULL timestamps last; ties go to the
    smallest banner. An aggregate with a total order, so it combines
    partially before the shuffle and is deterministic.
    """
    ts = F.col("VALID_FROM_DTTM")
    order = F.struct(ts.isNull(), -F.unix_micros(ts), F.col("NATIONAL_BANNER_DESC"))
    return outlets.groupBy("STORE_PHYSICAL_LOCATION_NO").agg(
        F.min_by("NATIONAL_BANNER_DESC", order).alias("NATIONAL_BANNER_DESC")
    )


def txn_with_banner(lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Drop lines without a store number; add the store's current banner (NULL if unknown)."""
    cols = lines.columns
    banners = latest.where(F.col("STORE_PHYSICAL_LOCATION_NO").isNotNull())
    return (
        lines.where(F.col("STORE_PHYSICAL_LOCATION_NO").isNotNull())
        .join(banners, "STORE_PHYSICAL_LOCATION_NO", "left")
        .select(*cols, "NATIONAL_BANNER_DESC")
    )


def cost_dedup(cost_weeks: DataFrame) -> DataFrame:
    """One cost row per (week, article, banner): lowest price, then lowest margin, NULLs last.

    Both values come from the same row. NULL key parts form their own groups
    and banner text is compared exactly.
    """
    order = F.struct(
        F.col("NET_PRICE").isNull(),
        F.col("NET_PRICE"),
        F.col("E2E_MARGIN").isNull(),
        F.col("E2E_MARGIN"),
    )
    best = F.min_by(F.struct("NET_PRICE", "E2E_MARGIN"), order)
    return (
        cost_weeks.groupBy(*COST_KEYS)
        .agg(best.alias("_best"))
        .select(*COST_KEYS, F.col("_best.NET_PRICE").alias("NET_PRICE"), F.col("_best.E2E_MARGIN").alias("E2E_MARGIN"))
    )


def price_units(uom: str = "ITEM_UOM_CD"):
    """'KG' when the unit code is exactly 'KG', else 'UNIT' (lower case and NULL included)."""
    return F.when(F.col(uom) == F.lit("KG"), F.lit("KG")).otherwise(F.lit("UNIT"))


def txn_with_margin(
    lines: DataFrame, costs: DataFrame, matched: str | None = None, by: tuple[str, ...] = ()
) -> DataFrame:
    """Add price unit, net unit price and line margin from the deduplicated weekly costs.

    Margin is unit margin x weight for items sold by weight, else x quantity;
    NULL when the cost row or a factor is missing. ``NET_PRICE`` is not
    scaled. ``costs`` is :func:`cost_dedup`'s output, one row per key, so the
    row count is unchanged. ``matched`` names an optional boolean column
    telling whether a cost row was found; ``by`` adds join keys.
    """
    cols = lines.columns
    extra = [matched] if matched else []
    keys = [*by, *COST_KEYS]
    cost = costs.select(
        *keys, "NET_PRICE", F.col("E2E_MARGIN").alias("_unit_margin"), *[F.lit(True).alias(m) for m in extra]
    )
    joined = lines.withColumn("PRICE_UNITS", price_units()).join(cost, keys, "left")
    factor = F.when(F.col("PRICE_UNITS") == "KG", F.col("ITEM_WEIGHT")).otherwise(F.col("ITEM_QTY"))
    margin = (F.col("_unit_margin") * factor).cast("decimal(23,4)")
    flags = [F.coalesce(F.col(m), F.lit(False)).alias(m) for m in extra]
    return joined.select(*cols, "PRICE_UNITS", "NET_PRICE", margin.alias("E2E_MARGIN"), *flags)
