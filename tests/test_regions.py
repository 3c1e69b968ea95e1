"""All-regions jobs: one plan for every region, equal to the single-region jobs."""

import os
import re

import pytest
from pyspark.sql import functions as F

from basketry.params import REGIONS, RunParams
from basketry.plans import jobs, runs
from basketry.sources.tables import load_tables
from compare import normalize_rows, spark_rows


def test_all_regions_equal_each_region_and_rewrite_keeps_others(spark, data_dir, scratch):
    path = os.path.join(data_dir, "sf0.001")
    tables = load_tables(spark, path)
    out = os.path.join(scratch, "clean_all")
    as_of = RunParams().as_of
    table = jobs.process_all_regions(tables, as_of, out, work_root=os.path.join(scratch, "work"))
    for region in REGIONS:
        single = runs.RegionContext(spark, path, RunParams(region=region)).clean
        mine = table.where(F.col("REGION_DESC") == region)
        assert normalize_rows(spark_rows(mine, single.columns)) == normalize_rows(spark_rows(single, single.columns))
    before = normalize_rows(spark_rows(table.where(F.col("REGION_DESC") != "west"), table.columns))
    west_before = table.where(F.col("REGION_DESC") == "west").count()
    rewritten = jobs.process_all_regions(tables, as_of, out, regions=["west"], work_root=os.path.join(scratch, "work2"))
    after = normalize_rows(spark_rows(rewritten.where(F.col("REGION_DESC") != "west"), table.columns))
    assert before == after
    assert rewritten.where(F.col("REGION_DESC") == "west").count() == west_before

def test_status_of_all_regions_equals_each_region(spark, data_dir, scratch):
    path = os.path.join(data_dir, "sf0.001")
    table = jobs.customer_status_all_regions(load_tables(spark, path), RunParams().as_of, os.path.join(scratch, "status"))
    for region in REGIONS:
        single = runs.RegionContext(spark, path, RunParams(region=region)).status
        mine = table.where(F.col("REGION") == region)
        assert normalize_rows(spark_rows(mine, single.columns)) == normalize_rows(spark_rows(single, single.columns))


@pytest.mark.parametrize("job", ["process_all_regions", "process_region_datasets"])
def test_lines_travel_twice_and_without_looked_up_attributes(spark, data_dir, scratch, monkeypatch, job):
    tables = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    out, work, as_of = os.path.join(scratch, "clean"), os.path.join(scratch, "work"), RunParams().as_of
    shuffled = []

    def inspect(df, *args, **kwargs):
        assert kwargs.get("cluster") is False  # gathering the rows of a day would be one more shuffle
        plan = df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
        inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
        shuffled.extend(columns for columns in inputs if "TRANSACTION_RK" in columns)

    monkeypatch.setattr(jobs, "replace_partitions", inspect)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        if job == "process_all_regions":
            jobs.process_all_regions(tables, as_of, out, ["west"], work)
        else:
            for kind in ("txn_lines", "cost_weeks"):
                getattr(tables, kind).write.parquet(jobs.region_dataset(scratch, kind, "west"))
            jobs.process_region_datasets(tables, scratch, as_of, out, work, ["west"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(shuffled) == 2  # to meet the cards and the costs
    assert not [columns for columns in shuffled if "DAY_OF_WEEK_NM" in columns or "LVL1_ID" in columns]
