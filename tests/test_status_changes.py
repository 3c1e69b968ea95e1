"""Status changes between two dates against labels computed in plain Python."""

import datetime as dt
import os

from basketry.params import RunParams
from basketry.plans import runs


def label(a, b):
    if a is None:
        return "entered"
    if b is None:
        return "left"
    if a["IS_ACTIVE"] == 0 and b["IS_ACTIVE"] == 1:
        return "became_active"
    if a["IS_ACTIVE"] == 1 and b["IS_ACTIVE"] == 0:
        return "became_inactive"
    if a["IS_NEW"] == 1 and b["IS_NEW"] == 0:
        return "no_longer_new"
    return "same"


def test_changes_match_brute_force(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    got = {r.CUSTOMER_CARD_ID: r.asDict() for r in runs.customer_status_changes(spark, path).collect()}
    first = runs.RegionContext(spark, path, RunParams(as_of=dt.date(2031, 7, 24))).status
    second = runs.RegionContext(spark, path, RunParams(as_of=dt.date(2031, 7, 31))).status
    s1 = {r.CUSTOMER_CARD_ID: r.asDict() for r in first.collect()}
    s2 = {r.CUSTOMER_CARD_ID: r.asDict() for r in second.collect()}
    assert set(got) == set(s1) | set(s2)
    for cid, row in got.items():
        a, b = s1.get(cid), s2.get(cid)
        assert row["CHANGE"] == label(a, b)
        assert row["IS_ACTIVE_1"] == (a["IS_ACTIVE"] if a else None)
        assert row["IS_NEW_2"] == (b["IS_NEW"] if b else None)
