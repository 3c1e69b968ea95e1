"""When customers become active, lapse and return, followed from the stream of clean lines.

A customer is active from a purchase until twelve weeks have passed without
another one. The state of a customer is their stretches of activity so far,
a few pairs of days. A new purchase extends or starts a stretch; a late one
may also join two. Lapsing needs no new line: the state store wakes the
customer when the stream's clock, the latest arrival seen, passes the day.

Calling Python for one customer takes longer than the work on their days. The
state store therefore keeps customers in groups, and a call follows all
customers of a group together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from basketry.params import ACTIVE_WEEKS, as_date
from basketry.streaming.clean_stream import latest_by_key

ACTIVITY = "CUSTOMER_CARD_ID bigint, ACTIVE_FROM array<date>, LAST_PURCHASE_DT array<date>, IS_ACTIVE int"
UPDATES = "CUSTOMER_CARD_ID bigint, first array<int>, last array<int>, IS_ACTIVE int"
CUSTOMER_GROUPS = 512
OUT_OF_ORDER_DAYS = 3650  # a feed may be replayed in any order over this many days
MS_PER_DAY = 86_400_000


def joined_stretches(stretches: Iterable[tuple[int, int]], active_days: int) -> list[tuple[int, int]]:
    """Stretches (first day, last purchase) in order, with those joined that no lapse separates."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(stretches):
        if out and first <= out[-1][1] + active_days + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def customer_activity_updates(
    clean: DataFrame, active_weeks: int = ACTIVE_WEEKS, customer_groups: int = CUSTOMER_GROUPS
) -> DataFrame:
    """All stretches of a customer whenever a purchase changes them or the customer lapses.

    ``clean`` is a stream of clean lines with ``LOAD_TS``. Days are numbered
    from 1970-01-01 inside the state. A batch stores anew each of the
    ``customer_groups`` that it touches, so take more of them for many millions of
    customers; their number can't change once a stream has state.
    """
    active_days = 7 * active_weeks
    # Arrival times are moved on and the watermark back by as much. The clock is then the latest
    # arrival, yet a line that is read long after later ones is still ahead of it and not dropped.
    purchases = (
        clean.where((F.col("SELLING_RETAIL_AMT") > 0) & F.col("CUSTOMER_CARD_ID").isNotNull())
        .withColumn("kept_until", F.col("LOAD_TS") + F.expr(f"INTERVAL {OUT_OF_ORDER_DAYS} DAYS"))
        .withWatermark("kept_until", f"{OUT_OF_ORDER_DAYS} days")
        .select(
            F.pmod(F.xxhash64("CUSTOMER_CARD_ID"), F.lit(customer_groups)).alias("customer_group"),
            F.col("CUSTOMER_CARD_ID").alias("customer"),
            F.unix_date("CALENDAR_DT").alias("day"),
            "kept_until",
        )
    )

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last_clock, *stored = state.get if state.exists else (0, [], [], [])
        known = {customer: list(zip(first, last)) for customer, first, last in zip(*stored)}
        bought = defaultdict(set)
        for batch in batches:
            for customer, day in zip(batch["customer"].tolist(), batch["day"].tolist()):
                bought[customer].add((day, day))

        clock = state.getCurrentWatermarkMs()
        updates, lapses = [], []
        for customer in known.keys() | bought.keys():
            before = known.get(customer)
            if customer in bought:
                known[customer] = joined_stretches([*(before or ()), *bought[customer]], active_days)
            lapse_ms = (known[customer][-1][1] + active_days + 1) * MS_PER_DAY
            if clock < lapse_ms:
                lapses.append(lapse_ms)
            if known[customer] != before or last_clock < lapse_ms <= clock:
                updates.append((customer, *map(list, zip(*known[customer])), int(clock < lapse_ms)))

        first, last = ([[stretch[end] for stretch in stretches] for stretches in known.values()] for end in (0, 1))
        state.update((clock, list(known), first, last))
        if lapses:
            state.setTimeoutTimestamp(min(lapses))
        if updates:
            yield pd.DataFrame(updates, columns=["CUSTOMER_CARD_ID", "first", "last", "IS_ACTIVE"])

    def dates(days: str) -> F.Column:
        return F.transform(days, lambda day: F.date_from_unix_date(day))

    return (
        purchases.groupBy("customer_group")
        .applyInPandasWithState(
            follow,
            UPDATES,
            "clock bigint, customer array<bigint>, first array<array<int>>, last array<array<int>>",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select("CUSTOMER_CARD_ID", dates("first").alias("ACTIVE_FROM"), dates("last").alias("LAST_PURCHASE_DT"), "IS_ACTIVE")
    )


def current_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each customer's stretches and whether they are active, as of the last arrival."""
    return latest_by_key(spark, table_dir, ["CUSTOMER_CARD_ID"], spark.createDataFrame([], ACTIVITY).schema)


def customer_lapses(activity: DataFrame, as_of, active_weeks: int = ACTIVE_WEEKS) -> DataFrame:
    """One row per stretch of activity, with the day the customer lapsed (NULL if not by ``as_of``)."""
    stretch = F.explode(F.arrays_zip("ACTIVE_FROM", "LAST_PURCHASE_DT")).alias("at")
    lapsed = F.date_add("at.LAST_PURCHASE_DT", 7 * active_weeks + 1)
    return activity.select("CUSTOMER_CARD_ID", stretch).select(
        "CUSTOMER_CARD_ID", "at.*", F.when(lapsed <= F.lit(as_date(as_of)), lapsed).alias("LAPSED_DT")
    )
