"""Streaming cleaning and customer state against the batch chain, over files landed by the test."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.operators.customers import customer_status
from basketry.operators.reports import weekly_banner_sales
from basketry.plans import jobs, runs
from basketry.streaming import clean_stream as S
from basketry.streaming import customer_activity as A
from compare import normalize_rows, spark_rows


def land(spark, tables_dir, landing_dir, pieces=4):
    """Split the raw lines into a few arrival files by load time (a small fixed table)."""
    lines = spark.read.parquet(os.path.join(tables_dir, "txn_lines.parquet"))
    bucket = F.ntile(pieces).over(Window.orderBy("LOAD_TS"))
    (
        lines.withColumn("arrival", bucket)
        .repartition("arrival")
        .write.partitionBy("arrival")
        .parquet(landing_dir)
    )


def same(a, b):
    return normalize_rows(spark_rows(a, b.columns)) == normalize_rows(spark_rows(b, b.columns))


def test_stream_equals_batch(spark, data_dir, scratch):
    path = os.path.join(data_dir, "sf0.001")
    ctx = runs.RegionContext(spark, path)
    landing = os.path.join(scratch, "landing")
    land(spark, path, landing)

    def stream(carry=()):
        lines = S.landing_stream(spark, landing, max_files_per_trigger=1)
        return S.clean_line_stream(lines, ctx.tables, ctx.params, ctx.ad_calendar, ctx.hierarchy, carry)

    sink, ckpt = os.path.join(scratch, "clean"), os.path.join(scratch, "clean_ckpt")
    S.start_clean_lines(stream(), sink, ckpt).awaitTermination()
    # A second run from the same checkpoint finds nothing new and writes nothing twice.
    S.start_clean_lines(stream(), sink, ckpt).awaitTermination()
    assert same(S.read_sink(spark, sink, ctx.clean.schema), ctx.clean)

    status_dir, status_ckpt = os.path.join(scratch, "status"), os.path.join(scratch, "status_ckpt")
    S.start_upserts(S.customer_status_updates(stream(), ctx.params), status_dir, status_ckpt).awaitTermination()
    schema = spark.createDataFrame([], "CUSTOMER_CARD_ID bigint, _in_scope int, _first date, _active int").schema
    current = S.latest_by_key(spark, status_dir, ["CUSTOMER_CARD_ID"], schema)
    assert same(S.status_from_updates(current, ctx.params), ctx.status)

    out, wk_ckpt = os.path.join(scratch, "weekly"), os.path.join(scratch, "weekly_ckpt")
    S.start_weekly_banner_sales(stream(carry=("LOAD_TS",)), ctx.ad_calendar, out, wk_ckpt).awaitTermination()
    carried = jobs.clean_chain_steps(ctx.tables, ctx.params, ctx.ad_calendar, ctx.hierarchy, carry=("LOAD_TS",))
    lines = carried["with_margin"]
    on_time = S.on_time_lines(spark, out, lines.schema)
    late = S.late_lines(spark, out, lines.schema)
    assert on_time.count() + late.count() == lines.count()
    closes = S.week_close(ctx.ad_calendar)
    assert late.join(closes, "YEAR_WK").where(F.col("LOAD_TS") < F.col("_closes_at")).count() == 0
    assert same(S.read_weekly_banner_sales(spark, out), weekly_banner_sales(on_time))


def test_upsert_log_takes_each_key_from_its_latest_batch(spark, scratch):
    log = os.path.join(scratch, "log")
    for batch in range(12):
        # Key 1 changes every batch, key 2 only in batch 3.
        rows = [(1, batch)] + ([(2, 100)] if batch == 3 else [])
        S._write_batch(spark.createDataFrame(rows, "k bigint, v int"), log, batch)
    schema = spark.createDataFrame([], "k bigint, v int").schema
    got = {r.k: r.v for r in S.latest_by_key(spark, log, ["k"], schema).collect()}
    assert got == {1: 11, 2: 100}
    S.compact(spark, log, ["k"], schema)
    assert [name for name in os.listdir(log) if name.startswith("batch=")] == ["batch=-1"]
    S._write_batch(spark.createDataFrame([(1, 12)], "k bigint, v int"), log, 12)
    assert {r.k: r.v for r in S.latest_by_key(spark, log, ["k"], schema).collect()} == {1: 12, 2: 100}


def test_late_lines_are_kept_once_when_a_batch_is_stopped(spark, scratch, monkeypatch):
    """Made-up clean lines of one week; the second batch fails after its lines were set aside."""
    schema = (
        "YEAR_WK string, NATIONAL_BANNER_DESC string, TRANSACTION_RK bigint, CUSTOMER_CARD_ID bigint, "
        "SELLING_RETAIL_AMT decimal(18,2), E2E_MARGIN decimal(23,4), LOAD_TS timestamp"
    )
    week_end = dt.date(2031, 7, 9)
    calendar = spark.createDataFrame([("203111", week_end)], "YEAR_WK string, CALENDAR_DT date")
    closes = dt.datetime(2031, 7, 17)
    arrivals = [
        [(1, closes - dt.timedelta(seconds=1)), (2, closes)],
        [(3, closes + dt.timedelta(days=40)), (3, closes + dt.timedelta(days=40)), (4, closes - dt.timedelta(days=3))],
    ]
    landing, out, ckpt = (os.path.join(scratch, name) for name in ("landing", "out", "ckpt"))

    def start():
        lines = spark.readStream.schema(schema).parquet(landing)
        return S.start_weekly_banner_sales(lines, calendar, out, ckpt)

    for number, lines in enumerate(arrivals):
        rows = [("203111", "A", basket, 7, 1, 1, landed) for basket, landed in lines]
        spark.createDataFrame([(*r[:4], *map(Decimal, r[4:6]), r[6]) for r in rows], schema).coalesce(1).write.mode("append").parquet(landing)
        if number == 1:
            with monkeypatch.context() as patch:
                patch.setattr(S, "weekly_banner_sales", lambda _: 1 / 0)
                with pytest.raises(Exception, match="division by zero"):
                    start().awaitTermination()
            # The batch was running: it had set its late lines aside, but is not committed.
            assert os.path.isdir(os.path.join(out, "late", "batch=1"))
            assert not os.path.exists(os.path.join(ckpt, "commits", "1"))
        start().awaitTermination()
    late = S.late_lines(spark, out, spark.createDataFrame([], schema).schema)
    assert sorted(r.TRANSACTION_RK for r in late.collect()) == [2, 3, 3]
    assert {r.WEEK_CLOSE_TS for r in late.collect()} == {closes}
    assert [(r.LINES, r.BASKETS) for r in S.read_weekly_banner_sales(spark, out).collect()] == [(2, 2)]


def test_customers_lapse_without_lines_of_their_own(spark, scratch):
    """Made-up purchases: quiet customers lapse while others go on buying, and late lines join stretches."""
    schema = "CUSTOMER_CARD_ID bigint, CALENDAR_DT date, SELLING_RETAIL_AMT decimal(18,2), LOAD_TS timestamp"
    start = dt.date(2031, 1, 1)
    batches = [
        [(1, 0, 5, 1), (2, 0, 5, 1), (2, 170, 5, 171), (3, 0, -5, 1), (5, 10, 5, 11)],
        [(4, 180, 5, 180), (4, 180, 5, 180)],
        [(2, 85, 5, 200), (1, 199, 5, 200), (5, 3, 5, 150)],  # the last line is read long after later arrivals
        [(4, 290, 5, 290)],
    ]
    landing, out, ckpt = (os.path.join(scratch, name) for name in ("landing", "activity", "ckpt"))
    lines, active = [], []
    for batch in batches:
        rows = [
            (customer, start + dt.timedelta(days=day), Decimal(amount), dt.datetime(2031, 1, 1) + dt.timedelta(days=landed))
            for customer, day, amount, landed in batch
        ]
        lines += rows
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        updates = A.customer_activity_updates(spark.readStream.schema(schema).parquet(landing))
        S.start_upserts(updates, out, ckpt).awaitTermination()  # each run goes on from the stored state
        active.append({r.CUSTOMER_CARD_ID for r in A.current_activity(spark, out).collect() if r.IS_ACTIVE})
    assert active == [{2}, {2, 4}, {1, 2, 4}, {4}]
    end = start + dt.timedelta(days=290)
    lapses = A.customer_lapses(A.current_activity(spark, out), end)
    day = lambda n: start + dt.timedelta(days=n)
    assert sorted(map(tuple, lapses.collect())) == [
        (1, day(0), day(0), day(85)),
        (1, day(199), day(199), day(284)),
        (2, day(0), day(170), day(255)),
        (4, day(180), day(180), day(265)),
        (4, day(290), day(290), None),
        (5, day(3), day(10), day(95)),
    ]
    table = spark.createDataFrame([r[:3] for r in lines], "CUSTOMER_CARD_ID bigint, CALENDAR_DT date, SELLING_RETAIL_AMT decimal(18,2)")
    for date in (day(201), day(260), day(289)):  # nothing arrives between these dates
        known = customer_status(table.where(F.col("CALENDAR_DT") <= date), date)
        expected = {r.CUSTOMER_CARD_ID for r in known.where("IS_ACTIVE = 1").collect()}
        valid = lapses.where((F.col("ACTIVE_FROM") <= date) & (F.col("LAPSED_DT").isNull() | (F.col("LAPSED_DT") > date)))
        assert {r.CUSTOMER_CARD_ID for r in valid.collect()} == expected


def test_many_customers_share_few_calls(spark, scratch):
    # Made-up lines: 2000 customers with two purchases each.
    lines = spark.range(4000, numPartitions=1).selectExpr(
        "id % 2000 AS CUSTOMER_CARD_ID",
        "date_add(DATE'2031-01-01', int(id / 2000)) AS CALENDAR_DT",
        "CAST(5 AS decimal(18,2)) AS SELLING_RETAIL_AMT",
        "TIMESTAMP'2031-01-03 00:00:00' AS LOAD_TS",
    )
    landing, out, ckpt = (os.path.join(scratch, name) for name in ("landing", "activity", "ckpt"))
    lines.write.parquet(landing)
    query = S.start_upserts(A.customer_activity_updates(spark.readStream.schema(lines.schema).parquet(landing)), out, ckpt)
    query.awaitTermination()
    # The store calls Python once for each of its rows.
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= A.CUSTOMER_GROUPS
    activity = A.current_activity(spark, out).collect()
    assert {r.CUSTOMER_CARD_ID for r in activity} == set(range(2000))
    stretch = ([dt.date(2031, 1, 1)], [dt.date(2031, 1, 2)], 1)
    assert all((r.ACTIVE_FROM, r.LAST_PURCHASE_DT, r.IS_ACTIVE) == stretch for r in activity)


def test_stored_lookups_leave_no_aggregate_to_the_batches(spark, data_dir):
    ctx = runs.RegionContext(spark, os.path.join(data_dir, "sf0.001"))
    lookups = S.stored_lookups(ctx.tables, ctx.params, ctx.ad_calendar, ctx.outputs.snapshots)
    steps = jobs.clean_chain_steps(ctx.tables, ctx.params, ctx.ad_calendar, ctx.hierarchy, **lookups)
    assert same(steps["with_margin"], ctx.clean)
    plan = steps["with_customer"]._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan


def test_a_batch_adds_one_file_for_each_day(spark, scratch):
    # Made-up lines: four landed files that all hold the same two days.
    rows = spark.range(80, numPartitions=4).selectExpr("id", "date_add(DATE'2031-01-01', int(id % 2)) AS CALENDAR_DT")
    landed, sink = os.path.join(scratch, "landed"), os.path.join(scratch, "sink")
    rows.write.parquet(landed)
    stream = spark.readStream.schema(rows.schema).parquet(landed)
    S.start_clean_lines(stream, sink, os.path.join(scratch, "log")).awaitTermination()
    days = [d for d in os.listdir(sink) if d.startswith("CALENDAR_DT=")]
    assert [len([f for f in os.listdir(os.path.join(sink, d)) if f.endswith(".parquet")]) for d in days] == [1, 1]


def test_a_weekly_batch_adds_one_file_for_each_week(spark, scratch):
    columns = "YEAR_WK string, LOAD_TS timestamp, NATIONAL_BANNER_DESC string, TRANSACTION_RK bigint, CUSTOMER_CARD_ID bigint, " \
        "SELLING_RETAIL_AMT decimal(18,2), E2E_MARGIN decimal(23,4)"
    # Made-up lines of two weeks, spread over several tasks.
    load = dt.datetime(2031, 1, 1)
    lines = spark.createDataFrame([(f"20310{i % 2}", load, "A", i, i, None, None) for i in range(80)], columns).repartition(4)
    closes = lines.selectExpr("YEAR_WK", "LOAD_TS + INTERVAL 1 DAY AS _closes_at").distinct()
    on_time, late, weekly = (os.path.join(scratch, name) for name in ("on_time", "late", "weekly"))
    S.process_weekly_batch(lines, 0, closes, on_time, late, weekly)
    weeks = [os.path.join(on_time, d, "batch=0") for d in os.listdir(on_time) if d.startswith("YEAR_WK=")]
    assert [len([f for f in os.listdir(w) if f.endswith(".parquet")]) for w in weeks] == [1, 1]
