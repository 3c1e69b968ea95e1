"""The value model beats constant and naive forecasts on a held-out quarter."""

import datetime as dt
import os

from pyspark.sql import functions as F

from basketry.operators import value_model as V
from basketry.operators.customers import customer_status
from basketry.plans import runs


def test_held_out_quarter_beats_baselines(spark, data_dir):
    ctx = runs.RegionContext(spark, os.path.join(data_dir, "sf0.1"))
    clean = ctx.clean.cache()
    held_out_start = ctx.params.as_of - dt.timedelta(weeks=12)
    train = V.training_set(clean, held_out_start - dt.timedelta(weeks=12), 12)
    mean = train.agg(F.avg("LABEL")).collect()[0][0]
    scored = V.fit_value_model(train).transform(V.training_set(clean, held_out_start, 12))

    def rmse(pred):
        return F.sqrt(F.avg(F.pow(pred - F.col("LABEL"), 2)))

    row = scored.select(
        rmse(F.col("prediction")).alias("model"),
        rmse(F.lit(mean)).alias("mean"),
        rmse(F.col("SPEND_12W")).alias("naive"),
    ).collect()[0]
    clean.unpersist()
    assert row.model < row.mean and row.model < row.naive


def test_scores_every_in_scope_customer_once(spark, data_dir):
    ctx = runs.RegionContext(spark, os.path.join(data_dir, "sf0.001"))
    scored = V.customer_value_model(ctx.clean, ctx.params.as_of)
    ids = [r.CUSTOMER_CARD_ID for r in scored.select("CUSTOMER_CARD_ID").collect()]
    status = customer_status(ctx.clean, ctx.params.as_of)
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.CUSTOMER_CARD_ID for r in status.select("CUSTOMER_CARD_ID").collect()}
    assert scored.where(F.col("PREDICTED_SPEND") < 0).count() == 0


def test_refunds_and_the_first_day_of_the_window_keep_a_customer_in_scope(spark):
    as_of = dt.date(2031, 7, 31)
    lines = [
        (1, as_of - dt.timedelta(days=3), 10, 5.0),
        (1, as_of - dt.timedelta(days=2), 11, -5.0),  # refunds the purchase within its week
        (2, as_of - dt.timedelta(weeks=104), 12, 7.0),
        (3, as_of - dt.timedelta(weeks=104, days=1), 13, 7.0),
        (4, as_of, 14, -1.0),
    ]
    clean = spark.createDataFrame(
        lines, "CUSTOMER_CARD_ID bigint, CALENDAR_DT date, TRANSACTION_RK bigint, SELLING_RETAIL_AMT double"
    )
    features = V.customer_features(clean, as_of).collect()
    assert {r.CUSTOMER_CARD_ID for r in features} == {1, 2}
    assert all(r[c] is not None for r in features for c in V.FEATURES)
