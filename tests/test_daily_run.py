"""The daily entry point: four outputs in order, paths per region and date, stop at the first failure."""

import os

import pytest

from basketry.plans import jobs, runs
from basketry.sources.tables import RetailTables, load_tables
from compare import normalize_rows, spark_rows


def test_daily_run_writes_each_output(spark, data_dir, scratch):
    path = os.path.join(data_dir, "sf0.001")
    summary = jobs.daily_preprocessing_run(load_tables(spark, path), "2031-08-01", "atlantic", scratch)
    rows = summary.collect()
    assert [r.JOB for r in rows] == [
        "build_ad_calendar",
        "build_product_hierarchy",
        "process_transactions",
        "build_customer_status",
    ]
    assert all("atlantic" in r.OUTPUT_PATH and "2031-08-01" in r.OUTPUT_PATH for r in rows)
    ctx = runs.RegionContext(spark, path)
    status = spark.read.parquet(rows[3].OUTPUT_PATH)
    assert normalize_rows(spark_rows(status, ctx.status.columns)) == normalize_rows(
        spark_rows(ctx.status, ctx.status.columns)
    )
    assert rows[2].ROWS_WRITTEN == ctx.clean.count()


def test_failing_job_stops_the_run_and_keeps_earlier_outputs(spark, data_dir, scratch):
    tables = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    # No product rows at all: the hierarchy job must fail.
    broken = RetailTables(**{**tables.__dict__, "products": tables.products.limit(0)})
    with pytest.raises(Exception):
        jobs.daily_preprocessing_run(broken, "2031-08-01", "atlantic", scratch)
    run_dir = os.path.join(scratch, "run_date=2031-08-01", "atlantic", "2031-07-31")
    assert os.path.isdir(os.path.join(run_dir, "ad_calendar"))
    assert not os.path.exists(os.path.join(run_dir, "clean_lines"))
    assert not os.path.exists(os.path.join(run_dir, "customer_status"))
