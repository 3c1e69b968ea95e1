"""Data-quality checks on the raw feeds and the cleaning chain.

Each check is an aggregate that reports counts, never a sample: repeated and
conflicting keys that would multiply or drop sales, duplicate deliveries,
lookups that fail, and raw lines that break the feed's rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.keys import card_key, outlet_key_int
from basketry.operators.calendar import raw_day
from basketry.operators.transactions import COST_KEYS
from basketry.sources.schemas import TXN_LINES


def key_check(df: DataFrame, table_name: str, keys: dict[str, Column], others: list[str]) -> DataFrame:
    """Repeats and conflicts of one table's join key.

    ``keys`` names the key parts; ``others`` are the columns whose
    disagreement under one key is a conflict (NULLs compare equal, since
    the check groups on them).
    """
    keyed = df.select(*[expr.alias(name) for name, expr in keys.items()], *others)
    null_key = F.lit(False)
    for name in keys:
        null_key = null_key | F.col(name).isNull()
    variants = keyed.where(~null_key).groupBy(*keys, *others).agg(F.count("*").alias("_n"))
    per_key = variants.groupBy(*keys).agg(F.sum("_n").alias("_rows"), F.count("*").alias("_variants"))
    key_stats = per_key.agg(
        F.count("*").alias("DISTINCT_KEYS"),
        F.count(F.when(F.col("_rows") > 1, 1)).alias("REPEATED_KEYS"),
        F.count(F.when(F.col("_variants") > 1, 1)).alias("CONFLICT_KEYS"),
    ).withColumn("TABLE_NAME", F.lit(table_name))
    row_stats = keyed.agg(
        F.count("*").alias("ROWS"), F.count(F.when(null_key, 1)).alias("NULL_KEYS")
    ).withColumn("TABLE_NAME", F.lit(table_name))
    out = row_stats.join(key_stats, "TABLE_NAME", "inner")
    unique = (F.col("REPEATED_KEYS") == 0) & (F.col("NULL_KEYS") == 0)
    return out.select(
        "TABLE_NAME", "ROWS", "NULL_KEYS", "DISTINCT_KEYS", "REPEATED_KEYS", "CONFLICT_KEYS", unique.alias("UNIQUE")
    )


def dimension_key_check(
    card_links: DataFrame,
    calendar_days: DataFrame,
    week_overrides: DataFrame,
    outlets: DataFrame,
    products: DataFrame,
    price_families: DataFrame,
    cost_weeks: DataFrame,
) -> DataFrame:
    """Key repeats and conflicts of every dimension the cleaning chain joins to."""

    def rest(df: DataFrame, used: list[str]) -> list[str]:
        return [c for c in df.columns if c not in used]

    checks = [
        key_check(
            card_links, "card_links", {"_card": card_key("CUSTOMER_CARD_SK")}, ["CUSTOMER_CARD_ID"]
        ),
        key_check(
            calendar_days,
            "calendar_days",
            {"_region": F.lower("REGION_DESC"), "_day": raw_day("CALENDAR_DT")},
            rest(calendar_days, ["REGION_DESC", "CALENDAR_DT"]),
        ),
        key_check(week_overrides, "week_overrides", {"_wk": F.col("YEAR_WK")}, rest(week_overrides, ["YEAR_WK"])),
        key_check(
            outlets,
            "outlets",
            {"_outlet": outlet_key_int("RETAIL_OUTLET_LOCATION_SK")},
            ["STORE_PHYSICAL_LOCATION_NO"],
        ),
        key_check(products, "products", {"_item": F.col("ITEM_SK")}, rest(products, ["ITEM_SK"])),
        key_check(
            price_families, "price_families", {"_article": F.col("ITEM_NO")}, rest(price_families, ["ITEM_NO"])
        ),
        key_check(
            cost_weeks,
            "cost_weeks",
            {f"_k{i}": F.col(c) for i, c in enumerate(COST_KEYS)},
            rest(cost_weeks, COST_KEYS),
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def card_map_conflicts(card_links: DataFrame, txn_lines: DataFrame) -> DataFrame:
    """Card keys mapped to two or more customers, with the raw lines they would duplicate."""
    conflicts = (
        card_links.where(F.col("CUSTOMER_CARD_ID").isNotNull())
        .select(card_key("CUSTOMER_CARD_SK").alias("CUSTOMER_CARD_SK"), "CUSTOMER_CARD_ID")
        .distinct()
        .groupBy("CUSTOMER_CARD_SK")
        .agg(F.count("*").alias("N_IDS"), F.sort_array(F.collect_list("CUSTOMER_CARD_ID")).alias("IDS"))
        .where(F.col("N_IDS") >= 2)
    )
    lines = (
        txn_lines.join(conflicts.select("CUSTOMER_CARD_SK"), "CUSTOMER_CARD_SK", "left_semi")
        .groupBy("CUSTOMER_CARD_SK")
        .agg(F.count("*").alias("N_LINES"))
    )
    return conflicts.join(lines, "CUSTOMER_CARD_SK", "left").select(
        "CUSTOMER_CARD_SK", "N_IDS", "IDS", F.coalesce("N_LINES", F.lit(0)).cast("bigint").alias("N_LINES")
    )


def txn_duplicate_lines(txn_lines: DataFrame) -> DataFrame:
    """Raw lines delivered more than once (all columns equal, NULLs equal), with copy counts.

    Few lines have copies, so counting them where they are read would only
    fill that task's memory. They are counted after the lines were dealt out.
    """
    cols = TXN_LINES.fieldNames()
    return (
        txn_lines.repartition(*cols)
        .groupBy(*cols)
        .agg(F.count("*").alias("COPIES"))
        .where(F.col("COPIES") > 1)
        .select(*cols, "COPIES")
    )


def cost_conflicts(cost_weeks: DataFrame) -> DataFrame:
    """Cost keys with two or more different (price, margin) rows, with the price spread."""
    variants = cost_weeks.groupBy(*COST_KEYS, "NET_PRICE", "E2E_MARGIN").agg(F.count("*").alias("_n"))
    return (
        variants.groupBy(*COST_KEYS)
        .agg(
            F.sum("_n").cast("bigint").alias("N_ROWS"),
            F.count("*").alias("N_DISTINCT"),
            F.min("NET_PRICE").alias("MIN_NET_PRICE"),
            F.max("NET_PRICE").alias("MAX_NET_PRICE"),
        )
        .where(F.col("N_DISTINCT") >= 2)
    )


# Outlet keys are digits, optionally zero-padded, optionally with a '.0' suffix.
OUTLET_KEY_PATTERN = r"^[0-9]+(\.0)?$"


def rejection_reason(sentinels=(1, -1)) -> Column:
    """First failing feed rule of a raw line, or NULL for a good line."""
    customer = F.col("CUSTOMER_SK")
    outlet = F.col("RETAIL_OUTLET_LOCATION_SK")
    promo = F.col("PROMO_SALES_IND_CD")
    return (
        F.when(customer.isNull(), "null_customer")
        .when(outlet.isNull(), "null_outlet")
        .when(~outlet.rlike(OUTLET_KEY_PATTERN), "bad_outlet")
        .when(F.col("CUSTOMER_CARD_SK").isNull() & ~customer.isin(list(sentinels)), "null_card")
        .when(promo.isNull() | ~promo.isin("Y", "N"), "bad_promo")
        .when(F.col("ITEM_WEIGHT") < 0, "bad_weight")
        .when(F.col("ITEM_QTY") < 1, "bad_qty")
    )


def validate_transactions(txn_lines: DataFrame) -> DataFrame:
    """Every raw line with ``REASON``: NULL when good, else the first rule it breaks."""
    return txn_lines.select(*TXN_LINES.fieldNames(), rejection_reason().alias("REASON"))
