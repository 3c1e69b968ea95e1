"""Approximate aggregates: mergeable sketches instead of exact distinct counts and ranks.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna quantiles
(``percentile_approx``) keep a fixed-size state per group, so they combine
partially before the shuffle no matter how many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketches: error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000
# Stored sketches have 2^16 registers: 0.4% standard error after merging, 64 KB each at most.
REACH_REGISTERS_LOG2 = 16


def approx_weekly_distinct_customers(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact lines and approximate distinct customers per ad week and banner."""
    return clean.groupBy("YEAR_WK", "NATIONAL_BANNER_DESC").agg(
        F.count("*").alias("LINES"),
        F.approx_count_distinct("CUSTOMER_CARD_ID", rsd).alias("APPROX_CUSTOMERS"),
    )


def approx_item_baskets(lines: DataFrame, region: str, start, end, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct baskets per item among the region's lines in a date range."""
    recent = lines.where(
        (F.col("REGION_DESC") == F.lit(region))
        & (F.col("CALENDAR_DT") >= F.lit(start))
        & (F.col("CALENDAR_DT") <= F.lit(end))
    )
    return recent.groupBy("ITEM_SK").agg(
        F.approx_count_distinct("TRANSACTION_RK", rsd).alias("APPROX_BASKETS")
    )


def approx_spend_quantiles(baskets: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact basket count and approximate median and 90th percentile of basket sales per store.

    Each returned quantile is one of the store's basket sales values.
    """
    return baskets.groupBy("STORE_PHYSICAL_LOCATION_NO").agg(
        F.count("*").alias("BASKETS"),
        F.percentile_approx("SALES", 0.5, accuracy).alias("P50"),
        F.percentile_approx("SALES", 0.9, accuracy).alias("P90"),
    )


def department_day_sketches(clean: DataFrame) -> DataFrame:
    """One mergeable summary of the customers of each department on each day.

    Summaries hold hashed registers instead of customer IDs. A day's rows
    depend on that day's lines alone, so new days can be appended.
    """
    return (
        clean.where(F.col("LVL1_ID").isNotNull())
        .groupBy("CALENDAR_DT", "LVL1_ID")
        .agg(F.hll_sketch_agg("CUSTOMER_CARD_ID", REACH_REGISTERS_LOG2).alias("CUSTOMERS"))
    )


def department_reach(sketches: DataFrame, start, end) -> DataFrame:
    """Approximate distinct customers per department from ``start`` to ``end``, from the day summaries alone."""
    return (
        sketches.where(F.col("CALENDAR_DT").between(F.lit(start), F.lit(end)))
        .groupBy("LVL1_ID")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("CUSTOMERS")).alias("APPROX_CUSTOMERS"))
    )
