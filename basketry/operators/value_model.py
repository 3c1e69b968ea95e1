"""Customer value model: next-quarter spend of in-scope customers from their weekly history.

Features are computed per customer from the weekly purchase history up to a
cut-off day (recency, frequency, spend, baskets, tenure, recent trend). A
gradient-boosted regression (Spark MLlib, trained on the executors) learns
the spend of the following ``horizon_weeks`` from a cut-off one horizon
before ``as_of``, where the outcome is known, and is then applied to the
features as of ``as_of``. Every step is a grouped aggregate or an MLlib
stage; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.params import as_date

FEATURES = [
    "RECENCY_WEEKS",
    "TENURE_WEEKS",
    "ACTIVE_WEEKS_12",
    "ACTIVE_WEEKS_52",
    "SPEND_12W",
    "SPEND_52W",
    "BASKETS_52W",
    "AVG_WEEKLY_SPEND_52W",
]

HISTORY_WEEKS = 104


def weekly_history(clean: DataFrame, cutoff, history_weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Spend and baskets per customer and week, weeks counted back from ``cutoff`` (0 = latest).

    ``PURCHASES`` counts lines with a positive amount, ``SCOPE_PURCHASES`` those
    on or after the day ``history_weeks`` weeks before ``cutoff``.
    """
    cutoff = as_date(cutoff)
    days_back = F.datediff(F.lit(cutoff), F.col("CALENDAR_DT"))
    week_back = F.floor(days_back / 7).cast("int")
    positive = F.col("SELLING_RETAIL_AMT") > 0
    return (
        clean.where(F.col("CALENDAR_DT") <= F.lit(cutoff))
        .withColumn("WEEK_BACK", week_back)
        .groupBy("CUSTOMER_CARD_ID", "WEEK_BACK")
        .agg(
            F.sum("SELLING_RETAIL_AMT").cast("double").alias("SPEND"),
            F.count_distinct("TRANSACTION_RK").alias("BASKETS"),
            F.count(F.when(positive, 1)).alias("PURCHASES"),
            F.count(F.when(positive & (days_back <= 7 * history_weeks), 1)).alias("SCOPE_PURCHASES"),
        )
    )


def customer_features(clean: DataFrame, cutoff, history_weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Features per customer in scope at ``cutoff``: a positive line in the ``history_weeks`` up to it.

    A purchase counts although a refund of the same week outweighs it.
    """
    weeks = weekly_history(clean, cutoff, history_weeks)
    bought = F.col("PURCHASES") > 0

    def within(n):
        return F.col("WEEK_BACK") < n

    feats = weeks.groupBy("CUSTOMER_CARD_ID").agg(
        F.min(F.when(bought, F.col("WEEK_BACK"))).alias("RECENCY_WEEKS"),
        F.max("WEEK_BACK").alias("TENURE_WEEKS"),
        F.count(F.when(bought & within(12), 1)).alias("ACTIVE_WEEKS_12"),
        F.count(F.when(bought & within(52), 1)).alias("ACTIVE_WEEKS_52"),
        F.coalesce(F.sum(F.when(within(12), F.col("SPEND"))), F.lit(0.0)).alias("SPEND_12W"),
        F.coalesce(F.sum(F.when(within(52), F.col("SPEND"))), F.lit(0.0)).alias("SPEND_52W"),
        F.coalesce(F.sum(F.when(within(52), F.col("BASKETS"))), F.lit(0)).alias("BASKETS_52W"),
        F.sum("SCOPE_PURCHASES").alias("_in_scope"),
    )
    return (
        feats.where(F.col("_in_scope") > 0)
        .withColumn("AVG_WEEKLY_SPEND_52W", F.col("SPEND_52W") / F.greatest(F.col("ACTIVE_WEEKS_52"), F.lit(1)))
        .select("CUSTOMER_CARD_ID", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    )


def future_spend(clean: DataFrame, after, through) -> DataFrame:
    """Spend per customer on days after ``after`` up to ``through``."""
    return (
        clean.where((F.col("CALENDAR_DT") > F.lit(as_date(after))) & (F.col("CALENDAR_DT") <= F.lit(as_date(through))))
        .groupBy("CUSTOMER_CARD_ID")
        .agg(F.sum("SELLING_RETAIL_AMT").cast("double").alias("LABEL"))
    )


def training_set(clean: DataFrame, cutoff, horizon_weeks: int) -> DataFrame:
    cutoff = as_date(cutoff)
    label = future_spend(clean, cutoff, cutoff + dt.timedelta(weeks=horizon_weeks))
    return (
        customer_features(clean, cutoff)
        .join(label, "CUSTOMER_CARD_ID", "left")
        .withColumn("LABEL", F.coalesce("LABEL", F.lit(0.0)))
    )


def fit_value_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="LABEL", maxDepth=4, maxIter=40, stepSize=0.1, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def customer_value_model(clean: DataFrame, as_of, horizon_weeks: int = 12, seed: int = 7) -> DataFrame:
    """Train on the last complete horizon and predict each in-scope customer's next-horizon spend."""
    as_of = as_date(as_of)
    train_cutoff = as_of - dt.timedelta(weeks=horizon_weeks)
    model = fit_value_model(training_set(clean, train_cutoff, horizon_weeks), seed)
    scored = model.transform(customer_features(clean, as_of))
    return scored.select(
        "CUSTOMER_CARD_ID",
        *FEATURES,
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("PREDICTED_SPEND"),
    )
