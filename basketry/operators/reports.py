"""Business reports over the clean sales lines (and the store dimension).

Every report is a grouped aggregate with partial (map-side) combining.
Where a report needs a lookup by date range it becomes an equi-join or a
running sum over days, so no report compares every row to every week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.fiscal import utc_date, utc_midnight
from basketry.operators.transactions import store_latest


def _sales():
    return F.sum("SELLING_RETAIL_AMT").alias("SALES")


def _margin():
    return F.sum("E2E_MARGIN").alias("MARGIN")


def weekly_banner_sales(clean: DataFrame) -> DataFrame:
    """Lines, baskets, customers, sales and margin per ad week and banner (NULL banner is a group)."""
    return clean.groupBy("YEAR_WK", "NATIONAL_BANNER_DESC").agg(
        F.count("*").alias("LINES"),
        F.count_distinct("TRANSACTION_RK").alias("BASKETS"),
        F.count_distinct("CUSTOMER_CARD_ID").alias("CUSTOMERS"),
        _sales(),
        _margin(),
    )


def week_over_week_sales(clean: DataFrame) -> DataFrame:
    """Sales per ad week beside the previous ad week's sales, across fiscal year ends."""
    weekly = clean.groupBy("YEAR_WK").agg(_sales(), F.min("YEAR_WK_PREV").alias("PREV_YEAR_WK"))
    prev = weekly.select(F.col("YEAR_WK").alias("PREV_YEAR_WK"), F.col("SALES").alias("PREV_SALES"))
    return weekly.join(prev, "PREV_YEAR_WK", "left").select(
        "YEAR_WK",
        "SALES",
        "PREV_YEAR_WK",
        "PREV_SALES",
        (F.col("SALES") - F.col("PREV_SALES")).alias("CHANGE"),
    )


def sales_by_fiscal_period(clean: DataFrame) -> DataFrame:
    """Lines, customers, sales and margin per fiscal period (NULL is a group)."""
    return clean.groupBy("PERIOD").agg(
        F.count("*").alias("LINES"),
        F.count_distinct("CUSTOMER_CARD_ID").alias("CUSTOMERS"),
        _sales(),
        _margin(),
    )


def margin_by_hierarchy_level(clean: DataFrame) -> DataFrame:
    """Sales and margin by department and category, department subtotals and a grand total.

    A ``ROLLUP``: ``GROUPING_LEVEL`` 0 for details, 1 for department
    subtotals, 2 for the total; NULL levels of unknown items stay details.
    """
    rolled = clean.rollup("LVL1_ID", "LVL2_ID").agg(
        F.grouping_id().alias("_gid"), _sales(), _margin()
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select("LVL1_ID", "LVL2_ID", level.cast("int").alias("GROUPING_LEVEL"), "SALES", "MARGIN")


def basket_totals(clean: DataFrame) -> DataFrame:
    """One row per basket: day, customer, store, lines, distinct items, units, sales and margin."""
    return clean.groupBy("TRANSACTION_RK").agg(
        F.min("CALENDAR_DT").alias("CALENDAR_DT"),
        F.min("CUSTOMER_CARD_ID").alias("CUSTOMER_CARD_ID"),
        F.min("STORE_PHYSICAL_LOCATION_NO").alias("STORE_PHYSICAL_LOCATION_NO"),
        F.count("*").alias("LINES"),
        F.count_distinct("ITEM_SK").alias("ITEMS"),
        F.sum("ITEM_QTY").cast("bigint").alias("UNITS"),
        _sales(),
        _margin(),
    )


def top_items_per_category(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items in most baskets within each category (ties by item key).

    The rank filter is planned as a per-group limit, so each category keeps
    at most ``k`` rows before its window is evaluated.
    """
    per_item = (
        clean.where(F.col("LVL2_ID").isNotNull())
        .groupBy("LVL2_ID", "ITEM_SK")
        .agg(F.count_distinct("TRANSACTION_RK").alias("BASKETS"), _sales())
    )
    rank = F.row_number().over(Window.partitionBy("LVL2_ID").orderBy(F.desc("BASKETS"), F.asc("ITEM_SK")))
    return (
        per_item.withColumn("ITEM_RANK", rank)
        .where(F.col("ITEM_RANK") <= k)
        .select("LVL2_ID", F.col("ITEM_RANK").cast("int").alias("ITEM_RANK"), "ITEM_SK", "BASKETS", "SALES")
    )


def is_promo(col: str = "PROMO_SALES_IND_CD"):
    """Promotion flag: the code, trimmed, equals 'Y' ignoring case; NULL is not a promotion."""
    return F.coalesce(F.upper(F.trim(F.col(col))) == F.lit("Y"), F.lit(False))


def promo_share_by_week(clean: DataFrame) -> DataFrame:
    """Lines and sales on promotion per ad week, with the promotion share of sales.

    A week without promotion lines has 0 for both; the share is NULL only where sales sum to 0.
    """
    promo = is_promo()
    out = clean.groupBy("YEAR_WK").agg(
        F.count("*").alias("LINES"),
        F.count(F.when(promo, 1)).alias("PROMO_LINES"),
        _sales(),
        F.coalesce(F.sum(F.when(promo, F.col("SELLING_RETAIL_AMT"))), F.lit(0)).alias("PROMO_SALES"),
    )
    share = F.when(
        F.col("SALES") != 0, F.col("PROMO_SALES").cast("double") / F.col("SALES").cast("double")
    )
    return out.select("YEAR_WK", "LINES", "PROMO_LINES", "SALES", "PROMO_SALES", share.alias("PROMO_SHARE"))


def weekly_active_customers(clean: DataFrame, ad_calendar: DataFrame, weeks: int = 12) -> DataFrame:
    """Active customers at the end of every ad week present in the lines.

    A customer is active at week end ``e`` with a positive line dated
    ``e - weeks`` to ``e``; a purchase on day ``d`` therefore covers the days
    ``d`` to ``d + 7 * weeks``. Each customer's purchase days are merged into
    disjoint covered intervals (gaps and islands over a per-customer
    window), each interval adds +1 on its first day and -1 after its last,
    and a running sum over days (one row per day, not per sale) gives the
    number of customers covering each week end. No customer-by-week
    expansion and no range join.
    """
    span = 7 * weeks
    bought = F.coalesce(F.col("SELLING_RETAIL_AMT") > 0, F.lit(False))
    # Stored, so that the lines are read once for both the weeks and the purchase days.
    visits = clean.groupBy("CUSTOMER_CARD_ID", "CALENDAR_DT", "YEAR_WK").agg(F.max(bought).alias("_bought")).checkpoint()
    present = visits.select("YEAR_WK").distinct()
    week_end = (
        ad_calendar.groupBy("YEAR_WK")
        .agg(F.max("CALENDAR_DT").alias("WEEK_END_DT"))
        .join(present, "YEAR_WK", "inner")
    )
    days = (
        visits.where(F.col("_bought") & F.col("CUSTOMER_CARD_ID").isNotNull())
        .select("CUSTOMER_CARD_ID", "CALENDAR_DT")
        .distinct()
    )
    by_customer = Window.partitionBy("CUSTOMER_CARD_ID").orderBy("CALENDAR_DT")
    gap = F.datediff("CALENDAR_DT", F.lag("CALENDAR_DT").over(by_customer))
    islands = (
        days.withColumn("_new", F.when(gap.isNull() | (gap > span + 1), 1).otherwise(0))
        .withColumn("_island", F.sum("_new").over(by_customer.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("CUSTOMER_CARD_ID", "_island")
        .agg(F.min("CALENDAR_DT").alias("_from"), F.max("CALENDAR_DT").alias("_last"))
    )
    events = (
        islands.select(F.col("_from").alias("_day"), F.lit(1).alias("_delta"))
        .unionByName(islands.select(F.date_add("_last", span + 1).alias("_day"), F.lit(-1).alias("_delta")))
        .groupBy("_day")
        .agg(F.sum("_delta").alias("_delta"))
    )
    marks = week_end.select(F.col("WEEK_END_DT").alias("_day"), F.lit(0).cast("bigint").alias("_delta"))
    running = (
        events.unionByName(marks)
        .groupBy("_day")
        .agg(F.sum("_delta").alias("_delta"))
        .withColumn("_covered", F.sum("_delta").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)))
    )
    return week_end.join(running, week_end["WEEK_END_DT"] == running["_day"], "left").select(
        "YEAR_WK", "WEEK_END_DT", F.coalesce("_covered", F.lit(0)).cast("bigint").alias("ACTIVE_CUSTOMERS")
    )


def new_customer_cohorts(clean: DataFrame) -> DataFrame:
    """Customers by the ad week of their first clean line, with how many came back later.

    The cohort is the smallest week among rows on the customer's first day;
    a customer returned with a row on a later day in a different week.
    Works on distinct (customer, day, week) triples, at most one per
    customer and day.
    """
    visits = clean.select("CUSTOMER_CARD_ID", "CALENDAR_DT", "YEAR_WK").distinct()
    first = F.min(F.struct("CALENDAR_DT", "YEAR_WK")).over(Window.partitionBy("CUSTOMER_CARD_ID"))
    tagged = visits.withColumn("_first", first)
    later_other_week = (F.col("CALENDAR_DT") > F.col("_first.CALENDAR_DT")) & (
        F.col("YEAR_WK") != F.col("_first.YEAR_WK")
    )
    per_customer = tagged.groupBy("CUSTOMER_CARD_ID").agg(
        F.min(F.col("_first.YEAR_WK")).alias("COHORT_YEAR_WK"),
        F.max(later_other_week.cast("int")).alias("_returned"),
    )
    return per_customer.groupBy("COHORT_YEAR_WK").agg(
        F.count("*").alias("CUSTOMERS"),
        F.sum("_returned").cast("bigint").alias("RETURNED"),
    )


def cost_coverage_by_week(clean: DataFrame) -> DataFrame:
    """Share of clean lines that found a cost row, per ad week and banner."""
    out = clean.groupBy("YEAR_WK", "NATIONAL_BANNER_DESC").agg(
        F.count("*").alias("LINES"), F.count("E2E_MARGIN").alias("LINES_WITH_MARGIN")
    )
    return out.withColumn("COVERAGE", F.col("LINES_WITH_MARGIN").cast("double") / F.col("LINES").cast("double"))


def banner_at_sale(clean: DataFrame, outlets: DataFrame) -> DataFrame:
    """Banner in effect at each line's sale date beside the latest banner the cleaning used.

    An as-of lookup in one join: each store has one row with its few versions,
    latest first (ties: smallest banner first), and the line takes the first
    that started before the end of its day.
    """
    version = F.struct(
        (-F.unix_micros("VALID_FROM_DTTM")).alias("order"),
        F.col("NATIONAL_BANNER_DESC").alias("banner"),
        F.col("VALID_FROM_DTTM").alias("start"),
    )
    versions = (
        outlets.where(F.col("STORE_PHYSICAL_LOCATION_NO").isNotNull() & F.col("VALID_FROM_DTTM").isNotNull())
        .groupBy("STORE_PHYSICAL_LOCATION_NO")
        .agg(F.sort_array(F.collect_set(version)).alias("_versions"))
    )
    started = F.filter("_versions", lambda v: v["start"] < utc_midnight("CALENDAR_DT", 1))
    return clean.join(versions, "STORE_PHYSICAL_LOCATION_NO", "left").select(
        "TRANSACTION_RK",
        "ITEM_SK",
        "CALENDAR_DT",
        "STORE_PHYSICAL_LOCATION_NO",
        F.col("NATIONAL_BANNER_DESC").alias("BANNER_LATEST"),
        F.get(started, F.lit(0))["banner"].alias("BANNER_AT_SALE"),
    )


def store_banner_history(outlets: DataFrame) -> DataFrame:
    """Each store's banner versions with their validity interval and a current flag."""
    versions = (
        outlets.where(F.col("STORE_PHYSICAL_LOCATION_NO").isNotNull() & F.col("VALID_FROM_DTTM").isNotNull())
        .select("STORE_PHYSICAL_LOCATION_NO", "VALID_FROM_DTTM", "NATIONAL_BANNER_DESC")
        .distinct()
    )
    starts = versions.select("STORE_PHYSICAL_LOCATION_NO", "VALID_FROM_DTTM").distinct()
    next_start = F.lead("VALID_FROM_DTTM").over(
        Window.partitionBy("STORE_PHYSICAL_LOCATION_NO").orderBy("VALID_FROM_DTTM")
    )
    bounds = starts.withColumn("VALID_TO", next_start)
    current = store_latest(outlets).select(
        "STORE_PHYSICAL_LOCATION_NO", F.col("NATIONAL_BANNER_DESC").alias("_current")
    )
    return (
        versions.join(bounds, ["STORE_PHYSICAL_LOCATION_NO", "VALID_FROM_DTTM"], "inner")
        .join(current, "STORE_PHYSICAL_LOCATION_NO", "left")
        .select(
            "STORE_PHYSICAL_LOCATION_NO",
            "NATIONAL_BANNER_DESC",
            "VALID_FROM_DTTM",
            "VALID_TO",
            F.coalesce(F.col("NATIONAL_BANNER_DESC") == F.col("_current"), F.lit(False)).alias("IS_CURRENT"),
        )
    )


def late_lines_report(lines: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per region and sale day: lines, lines landed late, and the longest delay in days.

    A line is late when it landed at or after midnight UTC starting the
    sale day plus ``late_after_days``.
    """
    late = F.col("LOAD_TS") >= utc_midnight("CALENDAR_DT", late_after_days)
    delay = F.datediff(utc_date("LOAD_TS"), F.col("CALENDAR_DT"))
    return lines.groupBy("REGION_DESC", "CALENDAR_DT").agg(
        F.count("*").alias("LINES"),
        F.count(F.when(late, 1)).alias("LATE_LINES"),
        F.max(delay).cast("int").alias("MAX_DELAY_DAYS"),
    )


def lifetime_value_curves(clean: DataFrame) -> DataFrame:
    """Sales and margin of each cohort of new customers in its first and every later fiscal period.

    A customer's cohort is their first period. ``LIFETIME_MARGIN`` is the
    cohort's margin so far per customer of the cohort. Periods in which none
    of them bought have a row of zeros; lines without a period are left out.
    """
    per_period = (
        clean.where(F.col("PERIOD").isNotNull()).groupBy("CUSTOMER_CARD_ID", "PERIOD").agg(_sales(), _margin())
    )
    first = F.min("PERIOD").over(Window.partitionBy("CUSTOMER_CARD_ID"))
    found = (
        per_period.withColumn("COHORT_PERIOD", first)
        .groupBy("COHORT_PERIOD", "PERIOD")
        .agg(F.count("*").alias("ACTIVE"), F.sum("SALES").alias("SALES"), F.sum("MARGIN").alias("MARGIN"))
    )
    # From here on there is one row per pair of periods at most.
    cohorts = found.groupBy("COHORT_PERIOD").agg(
        F.map_from_entries(F.collect_list(F.struct("PERIOD", F.struct("ACTIVE", "SALES", "MARGIN")))).alias("in_period")
    )
    every_period = F.array_distinct(F.flatten(F.collect_list(F.map_keys("in_period")).over(Window.partitionBy())))
    later = F.filter(F.col("periods"), lambda period: period >= F.col("COHORT_PERIOD"))
    curves = cohorts.withColumn("periods", every_period).select(
        "COHORT_PERIOD", "in_period", F.explode(later).alias("PERIOD")
    )
    here = F.try_element_at("in_period", F.col("PERIOD"))
    so_far = Window.partitionBy("COHORT_PERIOD").orderBy("PERIOD")
    return curves.select(
        "COHORT_PERIOD",
        "PERIOD",
        F.element_at("in_period", F.col("COHORT_PERIOD"))["ACTIVE"].alias("CUSTOMERS"),
        F.coalesce(here["ACTIVE"], F.lit(0)).alias("ACTIVE_CUSTOMERS"),
        F.coalesce(here["SALES"], F.lit(0)).cast("decimal(28,2)").alias("SALES"),
        F.coalesce(here["MARGIN"], F.lit(0)).cast("decimal(33,4)").alias("MARGIN"),
    ).withColumn("LIFETIME_MARGIN", F.sum("MARGIN").over(so_far).cast("double") / F.col("CUSTOMERS"))
