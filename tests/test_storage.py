"""Sinks and scans: round trips, refusals and overwrite scope."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from basketry.sources import storage, tables


def test_snapshot_round_trip_keeps_types_and_order(spark, scratch):
    # The three-row demo frame shape: long, double, string, date, timestamp.
    df = spark.createDataFrame(
        [(1, 1.5, "a", dt.date(2020, 1, 1), dt.datetime(2020, 1, 1, 1)),
         (2, None, "b", dt.date(2020, 1, 2), None),
         (3, 3.5, None, None, dt.datetime(2020, 1, 3, 3))],
        "a long, b double, c string, d date, e timestamp",
    )
    out = storage.snapshot(df, "demo", scratch, partition_by=["d"])
    assert out.schema == df.schema
    assert sorted(out.collect()) == sorted(df.collect())


def test_snapshot_refuses_empty_and_leaves_nothing(spark, scratch):
    empty = spark.createDataFrame([], "a long")
    with pytest.raises(storage.EmptyOutput):
        storage.snapshot(empty, "empty", scratch)
    assert not os.path.exists(scratch) or not any(n.startswith("empty") for n in os.listdir(scratch))


def test_write_checked_refuses_empty_and_keeps_existing(spark, scratch):
    path = os.path.join(scratch, "status")
    first = spark.createDataFrame([(1, 1)], "CUSTOMER_CARD_ID long, IN_SCOPE int")
    storage.write_checked(first, path)
    with pytest.raises(storage.EmptyOutput):
        storage.write_checked(first.limit(0), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, 1)]
    storage.write_checked(first.limit(0), path, allow_empty=True)
    assert spark.read.parquet(path).count() == 0


def test_partitioned_overwrite_removes_old_days(spark, scratch):
    path = os.path.join(scratch, "lines")
    a = spark.createDataFrame([(1, dt.date(2020, 1, 1)), (2, dt.date(2020, 1, 2))], "k long, CALENDAR_DT date")
    b = spark.createDataFrame([(3, dt.date(2020, 1, 3)), (3, dt.date(2020, 1, 3))], "k long, CALENDAR_DT date")
    storage.write_partitioned(a, path)
    out = storage.write_partitioned(b, path)
    assert sorted(tuple(r) for r in out.collect()) == [(3, dt.date(2020, 1, 3))] * 2
    assert out.schema == b.schema


def plain_rows(spark, path):
    """What a reader that knows nothing but the path gets."""
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


@pytest.mark.parametrize("moment", ["while writing", "before moving", "between the moves"])
def test_stopped_replacement_leaves_the_old_table(spark, scratch, monkeypatch, moment):
    path = os.path.join(scratch, "clean")
    a = spark.createDataFrame([(1, dt.date(2020, 1, 1))], "k long, CALENDAR_DT date")
    b = spark.createDataFrame([(2, dt.date(2020, 1, 2))], "k long, CALENDAR_DT date")
    storage.replace_table(a, path, partition_by=["CALENDAR_DT"])

    def stop(*_):
        raise RuntimeError("stopped")

    move = storage._move
    with monkeypatch.context() as patch:
        if moment == "between the moves":
            patch.setattr(storage, "_move", lambda s, old, new: stop() if "/new-" in old else move(s, old, new))
        broken = b.withColumn("k", F.raise_error(F.lit("stopped")).cast("long")) if moment == "while writing" else b
        with pytest.raises(Exception, match="stopped"):
            check = stop if moment == "before moving" else None
            storage.replace_table(broken, path, partition_by=["CALENDAR_DT"], check=check)
    assert plain_rows(spark, path) == [(1, dt.date(2020, 1, 1))]
    assert storage.replaced_versions(spark, path) == []
    storage.replace_table(b, path, partition_by=["CALENDAR_DT"])
    assert plain_rows(spark, path) == [(2, dt.date(2020, 1, 2))]
    assert not [n for n in os.listdir(os.path.join(scratch, "_clean")) if n.startswith("new-")]


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_earlier_version_can_be_read_and_restored(spark, scratch, partition_by):
    path = os.path.join(scratch, "table")
    a, b = (spark.range(n).withColumn("day", F.lit("2020-01-01").cast("date")) for n in (3, 5))
    storage.replace_table(a, path, partition_by)
    storage.replace_table(b, path, partition_by)
    (first,) = storage.replaced_versions(spark, path)
    assert plain_rows(spark, first) == sorted(map(tuple, a.collect()))
    storage.restore(spark, path, first)
    assert plain_rows(spark, path) == sorted(map(tuple, a.collect()))
    (second,) = storage.replaced_versions(spark, path)
    assert plain_rows(spark, second) == sorted(map(tuple, b.collect()))


def test_any_reader_sees_the_current_rows_after_each_write(spark, scratch):
    path = os.path.join(scratch, "days")
    days = [dt.date(2020, 1, d) for d in (1, 2, 3)]
    schema = "k long, CALENDAR_DT date"
    storage.write_partitioned(spark.createDataFrame([(9, days[0]), (9, dt.date(2019, 5, 5))], schema), path)
    table = spark.createDataFrame([(i, day) for i, day in enumerate(days)], schema)
    storage.write_partitioned(table, path)
    assert plain_rows(spark, path) == list(enumerate(days))
    fresh = spark.createDataFrame([(7, days[0])], schema)
    for _ in range(2):
        out = storage.replace_partitions(fresh, path, ["CALENDAR_DT"], ["2020-01-01", "2020-01-02"])
        assert sorted(map(tuple, out.collect())) == plain_rows(spark, path) == [(2, days[2]), (7, days[0])]
    with duckdb.connect() as con:
        found = con.sql(f"SELECT k, CALENDAR_DT FROM read_parquet('{path}/*/*.parquet') ORDER BY k").fetchall()
    assert found == [(2, days[2]), (7, days[0])]
    emptied = storage.replace_partitions(fresh.limit(0), path, ["CALENDAR_DT"], [d.isoformat() for d in days])
    assert emptied.collect() == [] and emptied.schema == table.schema


def test_partitions_of_a_new_table(spark, scratch):
    path = os.path.join(scratch, "new")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, region string")
    storage.replace_partitions(rows, path, ["region"], ["a", "b"])
    assert plain_rows(spark, path) == [(1, "a"), (2, "b")]


def test_table_readable(spark, scratch, data_dir):
    csv_path = os.path.join(scratch, "with_header.csv")
    spark.createDataFrame([(1, "x")], "a int, b string").coalesce(1).write.option("header", True).csv(csv_path)
    paths = [os.path.join(data_dir, "sf0.001", "txn_lines.parquet"), os.path.join(scratch, "missing"), csv_path]
    got = {r.PATH: r.READABLE for r in tables.table_readable(spark, paths).collect()}
    assert got == {paths[0]: True, paths[1]: False, paths[2]: True}


def test_read_table_rejects_mistyped_column(spark, scratch):
    path = os.path.join(scratch, "bad_lines")
    spark.createDataFrame([("x",)], "CUSTOMER_SK string").write.parquet(path)
    with pytest.raises(tables.SchemaMismatch):
        tables.read_txn_lines(spark, path)


def test_a_handful_of_partitions_is_written_without_sorting(spark, scratch, monkeypatch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before, during, writer = spark.conf.get(name), [], storage._writer

    def noted(*args):
        during.append(int(spark.conf.get(name)))
        return writer(*args)

    monkeypatch.setattr(storage, "_writer", noted)
    rows = spark.range(100).selectExpr("id", "id % 2 = 0 AS even")
    written = storage.replace_table(rows, scratch, partition_by=["even"], cluster=False)
    assert during[0] >= 2 and spark.conf.get(name) == before
    assert sorted(written.collect()) == sorted(rows.collect())
