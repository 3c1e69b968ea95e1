"""Plan shape and laws: no Python in the hot path, pushed filters, partition independence."""

import os

import pytest
from pyspark.sql import functions as F

from basketry.operators import customers
from basketry.plans import runs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_lines_plan_stays_in_the_jvm_and_pushes_filters(spark, data_dir):
    ctx = runs.RegionContext(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(ctx.clean)
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "PushedFilters: [IsNotNull(REGION_DESC), IsNotNull(CALENDAR_DT), EqualTo(REGION_DESC,atlantic)" in text


@pytest.mark.parametrize("name", ["customers_new", "customers_active", "txn_with_banner_as_of"])
def test_sales_lines_are_scanned_once(spark, data_dir, name):
    text = plan_text(getattr(runs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert len([line for line in text.splitlines() if "FileScan" in line and "txn_lines" in line]) == 1


def test_weekly_active_customers_reads_only_stored_visits(spark, data_dir):
    assert "txn_lines" not in plan_text(runs.weekly_active_customers(spark, os.path.join(data_dir, "sf0.001")))


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    ctx = runs.RegionContext(spark, os.path.join(data_dir, "sf0.001"))
    base = sorted(ctx.status.collect())
    shuffled = ctx.clean.repartition(3, F.rand(7))
    again = sorted(customers.customer_status(shuffled, ctx.params.as_of).select(*customers.STATUS_COLUMNS).collect())
    assert base == again


def test_enrichment_with_unique_keys_never_adds_rows(spark, data_dir):
    ctx = runs.RegionContext(spark, os.path.join(data_dir, "sf0.01"))
    steps = ctx.steps
    assert steps["with_product"].count() == steps["with_calendar"].count()
    assert steps["with_margin"].count() == steps["with_banner"].count()


def test_every_repaired_fiscal_year_has_whole_weeks(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    check = runs.calendar_week_check(spark, path).collect()
    atlantic = [r for r in check if r.REGION == "atlantic"]
    assert atlantic and all(r.OK for r in atlantic)
    # A region whose raw calendar lacks days must show short weeks in those years.
    gap_years = {(r.REGION, r.CALENDAR_DT) for r in runs.calendar_gaps(spark, path).collect()}
    short = {(r.REGION, r.FISCAL_YEAR) for r in check if r.SHORT_WEEKS > 0}
    from basketry.functions.fiscal import python_fiscal_year_start

    for region, day in gap_years:
        fy = day.year + 1 if day >= python_fiscal_year_start(day.year + 1) else day.year
        assert (region, fy) in short


def test_same_results_when_nothing_is_broadcast(spark, data_dir):
    from basketry.plans import jobs

    ctx = runs.RegionContext(spark, os.path.join(data_dir, "sf0.001"))
    expected = sorted(ctx.clean.collect())
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = jobs.clean_lines(ctx.tables, ctx.params, ctx.ad_calendar, ctx.hierarchy)
        text = plan_text(shuffled)
        # Only the semi join against the window's week keys (a bounded list) stays broadcast.
        broadcast = [line for line in text.splitlines() if "BroadcastHashJoin" in line and "LeftSemi" not in line]
        assert "SortMergeJoin" in text and not broadcast
        assert sorted(shuffled.collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
