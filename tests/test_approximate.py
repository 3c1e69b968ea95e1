"""Sketch-based aggregates stay inside their stated error bounds against exact counts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from basketry.operators import approximate, hierarchy, reports
from basketry.sources import storage
from basketry.sources.tables import load_tables
from basketry.plans import runs


def test_approx_item_baskets_close_to_exact(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    approx = runs.approx_item_baskets(spark, path)
    exact = hierarchy.item_basket_counts(
        load_tables(spark, path).txn_lines, "atlantic", dt.date(2031, 5, 1), dt.date(2031, 7, 31)
    )
    joined = approx.join(exact, "ITEM_SK", "full").collect()
    assert all(r.N_BASKETS is not None and r.APPROX_BASKETS is not None for r in joined)
    errs = [abs(r.APPROX_BASKETS - r.N_BASKETS) / r.N_BASKETS for r in joined]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_spend_quantiles_are_observed_values_near_exact_rank(spark):
    rows = [(s, i, float(i * (s + 1) % 997)) for s in range(3) for i in range(2000)]
    baskets = spark.createDataFrame(rows, "STORE_PHYSICAL_LOCATION_NO int, TRANSACTION_RK bigint, SALES double")
    out = {r.STORE_PHYSICAL_LOCATION_NO: r for r in approximate.approx_spend_quantiles(baskets).collect()}
    for s in range(3):
        values = sorted(v for st, _, v in rows if st == s)
        n = len(values)
        for q, got in ((0.5, out[s].P50), (0.9, out[s].P90)):
            assert got in values
            lo, hi = values.index(got), n - 1 - values[::-1].index(got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_weekly_distinct_customers_close_to_exact(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    ctx = runs.RegionContext(spark, path)
    approx = approximate.approx_weekly_distinct_customers(ctx.clean)
    exact = reports.weekly_banner_sales(ctx.clean).select("YEAR_WK", "NATIONAL_BANNER_DESC", "CUSTOMERS", F.col("LINES").alias("L"))
    rows = approx.join(exact, ["YEAR_WK", "NATIONAL_BANNER_DESC"], "full").collect()
    errs = [abs(r.APPROX_CUSTOMERS - r.CUSTOMERS) / r.CUSTOMERS for r in rows]
    assert all(r.LINES == r.L for r in rows)
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_department_reach_from_stored_summaries(spark, scratch):
    # 60000 customers on each of 30 days, shifted by 5000 a day; every line is delivered twice.
    day = F.date_add(F.lit(dt.date(2031, 7, 1)), (F.col("id") % 30).cast("int"))
    customer = F.floor(F.col("id") / 30) + 5000 * (F.col("id") % 30)
    lines = spark.range(30 * 60_000).select(day.alias("CALENDAR_DT"), customer.alias("CUSTOMER_CARD_ID"), F.lit("D1").alias("LVL1_ID"))
    few = spark.createDataFrame([(dt.date(2031, 7, 30), c, "D2") for c in (1, 2, 2, 3)], lines.schema)
    nowhere = few.withColumn("LVL1_ID", F.lit(None).cast("string"))
    sketches = approximate.department_day_sketches(lines.unionByName(lines).unionByName(few).unionByName(nowhere))
    sketches = storage.snapshot(sketches, "reach", scratch)
    assert sketches.count() == 31 and sketches.columns == ["CALENDAR_DT", "LVL1_ID", "CUSTOMERS"]
    for first, last in ((1, 1), (3, 12), (1, 30)):
        got = approximate.department_reach(sketches, dt.date(2031, 7, first), dt.date(2031, 7, last)).collect()
        reach = {r.LVL1_ID: r.APPROX_CUSTOMERS for r in got}
        exact = 60_000 + 5000 * (last - first)
        assert abs(reach["D1"] - exact) <= 0.02 * exact
        assert reach.get("D2") == (3 if last == 30 else None)
