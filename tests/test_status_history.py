"""The status history against the status of single dates, and how stretches of activity join."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from basketry.operators.customers import customer_status, customer_status_history
from basketry.plans import jobs, runs
from basketry.streaming.customer_activity import joined_stretches


def test_history_equals_the_status_of_each_date(spark, data_dir):
    ctx = runs.RegionContext(spark, f"{data_dir}/sf0.001")
    history = runs.customer_status_history(spark, f"{data_dir}/sf0.001").toPandas()
    wide = replace(ctx.params, history_weeks=116 + 103)
    lines = jobs.clean_lines(ctx.tables, wide, ctx.ad_calendar, ctx.hierarchy)
    lines = lines.select("CUSTOMER_CARD_ID", "CALENDAR_DT", "SELLING_RETAIL_AMT").toPandas()
    lines = spark.createDataFrame(lines, "CUSTOMER_CARD_ID long, CALENDAR_DT date, SELLING_RETAIL_AMT decimal(18,2)")
    for weeks in (0, 1, 20, 55, 102, 103):
        day = ctx.params.weeks_back(weeks)
        known = lines.where(F.col("CALENDAR_DT").between(day - dt.timedelta(weeks=116), day))
        expected = {(r.CUSTOMER_CARD_ID, r.IS_NEW, r.IS_ACTIVE) for r in customer_status(known, day).collect()}
        valid = history[(history["VALID_FROM"] <= day) & (history["VALID_TO"] >= day)]
        got = list(zip(valid["CUSTOMER_CARD_ID"], valid["IS_NEW"], valid["IS_ACTIVE"]))
        assert len(got) == len(set(got)) and set(got) == expected


def test_history_edges(spark):
    as_of = dt.date(2031, 7, 31)
    days = [
        (1, as_of - dt.timedelta(days=84), True),  # still active on the last date, old by then
        (2, as_of, True),
        (3, as_of, False),  # a refund alone brings nobody in scope
        (4, as_of - dt.timedelta(weeks=400), True),  # long gone
    ]
    table = spark.createDataFrame(days, "CUSTOMER_CARD_ID long, CALENDAR_DT date, BOUGHT boolean")
    got = sorted(map(tuple, customer_status_history(table, as_of, dates=14).collect()))
    back = lambda weeks: as_of - dt.timedelta(weeks=weeks)
    assert got == [(1, back(12), back(4), 1, 1), (1, back(3), as_of, 0, 1), (2, as_of, as_of, 1, 1)]
    assert customer_status_history(table.limit(0), as_of).collect() == []


def test_joined_stretches():
    assert joined_stretches([(100, 100), (0, 5), (90, 90)], 84) == [(0, 100)]
    assert joined_stretches([(0, 0), (85, 85), (171, 171)], 84) == [(0, 85), (171, 171)]
    assert joined_stretches([(0, 50), (10, 20)], 84) == [(0, 50)]
