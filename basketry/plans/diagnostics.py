"""Where sales are lost: the drop funnel and failed lookups of the cleaning chain.

Both reports run the chain once with tagging left joins and count every
step or lookup in a single aggregate, so the sales lines are scanned once
(plus one count for the first steps) whatever the number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.keys import outlet_key_int
from basketry.operators.calendar import LINE_CALENDAR_COLUMNS
from basketry.operators.transactions import (
    COST_KEYS,
    card_map,
    store_latest,
    store_map,
    txn_known_customers,
    txn_window,
    txn_with_margin,
    txn_with_product,
)
from basketry.params import RunParams
from basketry.plans.jobs import window_costs
from basketry.sources.tables import RetailTables


def _ranked(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """``df`` with the rank of each row among the rows of its key (1 = first)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(*order)))


def tagged_chain(
    tables: RetailTables, params: RunParams, ad_calendar: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """The cleaning chain after the known-customer step with every lookup tagged, not filtered.

    Lookups are left joins; the rows a lookup can multiply (card IDs of a
    key, calendar rows of a day, stores of an outlet key) carry their rank
    (``_card_rank``, ``_cal_rank``, ``_store_rank``; NULL when nothing
    matched), and ``_in_hierarchy`` / ``_has_cost`` tell whether the item
    and the cost row were found. Any step's rows are the expanded rows that
    pass its filters and are first in every later expansion.
    """
    lines = txn_known_customers(
        txn_window(tables.txn_lines, params.region, params.history_start, params.as_of), params.sentinels
    )
    ids = card_map(tables.card_links).where(F.col("CUSTOMER_CARD_ID").isNotNull())
    ids = _ranked(ids, "CUSTOMER_CARD_SK", ["CUSTOMER_CARD_ID"], "_card_rank")
    out = lines.join(ids, "CUSTOMER_CARD_SK", "left")
    cal = _ranked(
        ad_calendar.select("CALENDAR_DT", *LINE_CALENDAR_COLUMNS), "CALENDAR_DT", LINE_CALENDAR_COLUMNS, "_cal_rank"
    )
    out = out.join(cal, "CALENDAR_DT", "left")
    out = txn_with_product(out, hierarchy, matched="_in_hierarchy")
    stores = _ranked(store_map(tables.outlets), "_outlet_key", ["STORE_PHYSICAL_LOCATION_NO"], "_store_rank")
    out = out.withColumn("_outlet_key", outlet_key_int("RETAIL_OUTLET_LOCATION_SK")).join(
        stores, "_outlet_key", "left"
    )
    latest = store_latest(tables.outlets).where(F.col("STORE_PHYSICAL_LOCATION_NO").isNotNull())
    out = out.join(latest, "STORE_PHYSICAL_LOCATION_NO", "left")
    return txn_with_margin(out, window_costs(tables.cost_weeks, ad_calendar, params), matched="_has_cost")



def txn_drop_funnel(
    tables: RetailTables, params: RunParams, ad_calendar: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Rows surviving each cleaning step for one region, with product and margin coverage.

    Step 0 is the region's raw lines; steps 1-8 follow the chain. Counts
    include repeats and rows multiplied by joins. ``LINES_NO_PRODUCT`` and
    ``LINES_WITH_MARGIN`` are NULL before the step that adds their column.

    One pass over :func:`tagged_chain` counts steps 3-8; steps 0-2 come
    from one count over the region's lines.
    """
    region_lines = tables.txn_lines.where(F.col("REGION_DESC") == F.lit(params.region))
    in_window = F.col("CALENDAR_DT").between(F.lit(params.history_start), F.lit(params.as_of))
    known = F.col("CUSTOMER_SK").isNotNull() & ~F.col("CUSTOMER_SK").isin(list(params.sentinels))
    head = region_lines.agg(
        F.count("*").alias("s0"),
        F.count(F.when(in_window, 1)).alias("s1"),
        F.count(F.when(in_window & known, 1)).alias("s2"),
    )

    out = tagged_chain(tables, params, ad_calendar, hierarchy)

    def first(rank: str):
        return F.col(rank).isNull() | (F.col(rank) == 1)

    has_id = F.col("_card_rank").isNotNull()
    has_cal = F.col("_cal_rank").isNotNull()
    has_store = F.col("STORE_PHYSICAL_LOCATION_NO").isNotNull()
    no_product = F.col("ITEM_NO").isNull()
    with_margin = F.col("E2E_MARGIN").isNotNull()
    s3 = has_id & first("_cal_rank") & first("_store_rank")
    s4 = has_id & has_cal & first("_store_rank")
    s6 = has_id & has_cal
    s7 = s6 & has_store
    tail = out.agg(
        F.count(F.when(s3, 1)).alias("s3"),
        F.count(F.when(s4, 1)).alias("s4"),
        F.count(F.when(s4 & no_product, 1)).alias("p5"),
        F.count(F.when(s6, 1)).alias("s6"),
        F.count(F.when(s6 & no_product, 1)).alias("p6"),
        F.count(F.when(s7, 1)).alias("s7"),
        F.count(F.when(s7 & no_product, 1)).alias("p7"),
        F.count(F.when(s7 & with_margin, 1)).alias("m8"),
    )
    # Both sides are single-row totals; a constant key pairs them.
    counts = head.withColumn("_one", F.lit(1)).join(tail.withColumn("_one", F.lit(1)), "_one")
    none = F.lit(None).cast("bigint")
    rows = [
        (0, "raw", F.col("s0"), none, none),
        (1, "window", F.col("s1"), none, none),
        (2, "known_customers", F.col("s2"), none, none),
        (3, "with_customer", F.col("s3"), none, none),
        (4, "with_calendar", F.col("s4"), none, none),
        (5, "with_product", F.col("s4"), F.col("p5"), none),
        (6, "with_store", F.col("s6"), F.col("p6"), none),
        (7, "with_banner", F.col("s7"), F.col("p7"), none),
        (8, "with_margin", F.col("s7"), F.col("p7"), F.col("m8")),
    ]
    steps = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(no).cast("int").alias("STEP_NO"),
                    F.lit(name).alias("STEP"),
                    n.cast("bigint").alias("LINES"),
                    p.cast("bigint").alias("LINES_NO_PRODUCT"),
                    m.cast("bigint").alias("LINES_WITH_MARGIN"),
                )
                for no, name, n, p, m in rows
            ]
        )
    )
    return counts.select(steps.alias("s")).select("s.*")


def unmatched_keys_report(
    tables: RetailTables, params: RunParams, ad_calendar: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Lines and distinct keys lost or left blank at each lookup of the chain.

    Each lookup counts the rows of the step that feeds it which the lookup
    fails (for ``outlet``, the rows left with a NULL store), all from one
    pass over :func:`tagged_chain`. NULL keys count as lines, never as keys.
    """
    out = tagged_chain(tables, params, ad_calendar, hierarchy)

    def first(rank: str):
        return F.col(rank).isNull() | (F.col(rank) == 1)

    has_id = F.col("_card_rank").isNotNull()
    has_cal = F.col("_cal_rank").isNotNull()
    lost = {
        "card": ~has_id & first("_cal_rank") & first("_store_rank"),
        "calendar": has_id & ~has_cal & first("_store_rank"),
        "product": has_id & has_cal & ~F.col("_in_hierarchy") & first("_store_rank"),
        "outlet": has_id & has_cal & F.col("STORE_PHYSICAL_LOCATION_NO").isNull(),
        "cost": has_id & has_cal & F.col("STORE_PHYSICAL_LOCATION_NO").isNotNull() & ~F.col("_has_cost"),
    }
    keys = {
        "card": [F.col("CUSTOMER_CARD_SK")],
        "calendar": [F.col("CALENDAR_DT")],
        "product": [F.col("ITEM_SK")],
        "outlet": [F.col("_outlet_key")],
        "cost": [F.col(c) for c in COST_KEYS],
    }
    aggs = []
    for name, cond in lost.items():
        aggs.append(F.count(F.when(cond, 1)).alias(f"{name}_lines"))
        key_cols = [F.when(cond, k) for k in keys[name]]
        aggs.append(F.count_distinct(*key_cols).alias(f"{name}_keys"))
    totals = out.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("LOOKUP"),
                    F.col(f"{name}_lines").alias("LINES"),
                    F.col(f"{name}_keys").alias("KEYS"),
                )
                for name in lost
            ]
        )
    )
    return totals.select(rows.alias("r")).select("r.*")
