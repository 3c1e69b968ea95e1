"""Stored clean lines brought up to changed dimensions, and runs from regional datasets."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketry.params import RunParams
from basketry.plans import jobs, runs
from basketry.sources.tables import RetailTables, load_tables
from compare import normalize_rows, spark_rows


def same(a, b):
    return normalize_rows(spark_rows(a, b.columns)) == normalize_rows(spark_rows(b, b.columns))


def test_restating_follows_the_dimensions(spark, data_dir):
    ctx = runs.RegionContext(spark, os.path.join(data_dir, "sf0.001"), RunParams(as_of=dt.date(2031, 5, 1)))
    path, tables = ctx.outputs.job("clean_lines"), ctx.tables
    stored = jobs.process_transactions(tables, ctx.params, path, ctx.ad_calendar, ctx.hierarchy)
    before = normalize_rows(spark_rows(stored, stored.columns))
    again = jobs.restate_clean_transactions(tables.outlets, tables.cost_weeks, ctx.hierarchy, path)
    assert normalize_rows(spark_rows(again, stored.columns)) == before
    # Other categories, doubled margins and one item less than before.
    gone = again.groupBy("ITEM_SK").count().orderBy("count", "ITEM_SK").first().ITEM_SK
    changed = ctx.hierarchy.where(F.col("ITEM_SK") != gone).withColumn("LVL2_ID", F.concat(F.lit("new "), "LVL2_ID"))
    costs = tables.cost_weeks.withColumn("E2E_MARGIN", (2 * F.col("E2E_MARGIN")).cast("decimal(10,2)"))
    expected = jobs.clean_lines(
        RetailTables(**{**tables.__dict__, "cost_weeks": costs}), ctx.params, ctx.ad_calendar, changed
    )
    for _ in range(2):
        restated = jobs.restate_clean_transactions(tables.outlets, costs, changed, path)
        assert same(restated, expected)
        assert same(spark.read.parquet(path), expected)


def test_region_with_a_missing_dataset_is_named_and_the_others_are_written(spark, data_dir, scratch):
    tables = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    datasets, output = os.path.join(scratch, "datasets"), os.path.join(scratch, "clean")
    tables.txn_lines.where("REGION_DESC = 'west'").write.parquet(jobs.region_dataset(datasets, "txn_lines", "west"))
    tables.cost_weeks.write.parquet(jobs.region_dataset(datasets, "cost_weeks", "west"))
    tables.txn_lines.write.parquet(jobs.region_dataset(datasets, "txn_lines", "quebec"))
    with pytest.raises(jobs.MissingDatasets) as missing:
        jobs.process_region_datasets(
            tables, datasets, RunParams().as_of, output, os.path.join(scratch, "work"), regions=["quebec", "west"]
        )
    assert missing.value.paths == [jobs.region_dataset(datasets, "cost_weeks", "quebec")]
    west = runs.RegionContext(spark, os.path.join(data_dir, "sf0.001"), RunParams(region="west"))
    assert same(spark.read.parquet(output), west.clean.withColumn("REGION_DESC", F.lit("west")))
