"""Named tables: what readers get by name and by location, before, during and after publishing."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from basketry.operators.changes import table_changes
from basketry.operators.customers import customer_status
from basketry.sources import catalog


@pytest.fixture()
def name():
    return f"lines_{uuid.uuid4().hex[:8]}"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_name_and_location_give_the_latest_version(spark, scratch, name):
    a, b = spark.range(50).withColumn("v", F.lit("a")), spark.range(20, 90).withColumn("v", F.lit("b"))
    first = catalog.publish(a, name, scratch, "id", buckets=4)
    began_earlier = spark.read.parquet(catalog.location(spark, name))
    assert rows(first) == rows(a)
    for _ in range(2):
        catalog.publish(b, name, scratch, "id", buckets=4)
        assert rows(spark.table(name)) == rows(spark.read.parquet(catalog.location(spark, name))) == rows(b)
    assert rows(began_earlier) == rows(a)
    versions = catalog.versions(spark, name)
    assert len(versions) == 3 and rows(spark.table(versions[0])) == rows(a)
    catalog.point_to(spark, name, versions[0])
    assert rows(spark.table(name)) == rows(a)


def test_stopped_publish_leaves_nothing(spark, scratch, name, monkeypatch):
    a = spark.range(10)
    catalog.publish(a, name, scratch, "id", buckets=2)
    broken = a.select(F.when(F.col("id") == 7, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        catalog.publish(broken, name, scratch, "id", buckets=2)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(catalog, "point_to", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            catalog.publish(spark.range(3), name, scratch, "id", buckets=2)
    assert rows(spark.table(name)) == rows(a)
    assert catalog.versions(spark, name) == [f"{name}_version_1"]
    with pytest.raises(ValueError, match="other columns"):
        catalog.publish(a.withColumn("more", F.lit(1)), name, scratch, "id", buckets=2)


def test_reports_by_customer_need_no_shuffle(spark, scratch, name):
    day = F.date_add(F.lit(dt.date(2031, 7, 1)), (F.col("id") % 20).cast("int"))
    lines = spark.range(500).select(
        (F.col("id") % 37).alias("CUSTOMER_CARD_ID"), day.alias("CALENDAR_DT"), F.lit(2).alias("SELLING_RETAIL_AMT")
    )
    status = customer_status(catalog.publish(lines, name, scratch, "CUSTOMER_CARD_ID", buckets=4), dt.date(2031, 7, 31))
    plan = status._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert rows(status) == rows(customer_status(lines, dt.date(2031, 7, 31)))


def test_table_changes_count_repeats_and_nulls(spark):
    schema = "a int, b string"
    before = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z"), (None, None)], schema)
    after = spark.createDataFrame([(1, "x"), (2, None), (2, None), (4, "z"), (None, None)], schema)
    expected = [(1, "x", "removed", 1), (2, None, "added", 1), (3, "z", "removed", 1), (4, "z", "added", 1)]
    assert rows(table_changes(before, after)) == sorted(expected, key=repr)
    assert rows(table_changes(before, before)) == []
