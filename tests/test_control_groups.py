"""Test/control split: deterministic per customer, new customers never in control, share near p."""

import math
import os

from pyspark.sql import functions as F

from basketry.operators import customers
from basketry.plans import runs


def test_control_share_within_bound(spark, data_dir):
    for scale in ("sf0.01", "sf0.1"):
        status = runs.RegionContext(spark, os.path.join(data_dir, scale)).status
        groups = customers.control_group_assignment(status, share=0.1, seed=11)
        assert groups.where((F.col("IS_NEW") == 1) & (F.col("CONTROL") == 1)).count() == 0
        eligible = groups.where(F.col("IS_NEW") == 0)
        n = eligible.count()
        share = eligible.where(F.col("CONTROL") == 1).count() / n
        assert abs(share - 0.1) <= 3 * math.sqrt(0.1 * 0.9 / n)


def test_same_seed_same_groups_and_adding_customers_changes_no_one(spark):
    # Made-up customer IDs.
    small = spark.createDataFrame([(i, 0) for i in range(0, 2000, 3)], "CUSTOMER_CARD_ID bigint, IS_NEW int")
    large = spark.createDataFrame([(i, 0) for i in range(2000)], "CUSTOMER_CARD_ID bigint, IS_NEW int")
    a = {r.CUSTOMER_CARD_ID: r.CONTROL for r in customers.control_group_assignment(small, seed=5).collect()}
    b = {r.CUSTOMER_CARD_ID: r.CONTROL for r in customers.control_group_assignment(large, seed=5).collect()}
    c = {r.CUSTOMER_CARD_ID: r.CONTROL for r in customers.control_group_assignment(large, seed=6).collect()}
    assert all(b[k] == v for k, v in a.items())
    assert b != c
