"""Customer status: in scope, new and active as of a date.

All three flags come from one conditional aggregate per customer over the
clean lines, so the fact is scanned once and combined partially before the
shuffle (a very heavy customer costs one partial row per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.params import ACTIVE_WEEKS, HISTORY_WEEKS, IN_SCOPE_WEEKS, NEW_WEEKS, as_date, weeks_before_date

STATUS_COLUMNS = ["CUSTOMER_CARD_ID", "IN_SCOPE", "IS_NEW", "IS_ACTIVE"]


def _positive_between(start, end):
    return (
        (F.col("SELLING_RETAIL_AMT") > 0)
        & (F.col("CALENDAR_DT") >= F.lit(start))
        & (F.col("CALENDAR_DT") <= F.lit(end))
    )


def customers_in_scope(clean: DataFrame, as_of, weeks: int = IN_SCOPE_WEEKS) -> DataFrame:
    """Customers with a positive line dated ``as_of`` minus ``weeks`` to ``as_of`` (per line, not net)."""
    as_of = as_date(as_of)
    return (
        clean.where(_positive_between(weeks_before_date(as_of, weeks), as_of) & F.col("CUSTOMER_CARD_ID").isNotNull())
        .select("CUSTOMER_CARD_ID")
        .distinct()
        .withColumn("IN_SCOPE", F.lit(1))
    )


def customer_status(
    clean: DataFrame,
    as_of,
    in_scope_weeks: int = IN_SCOPE_WEEKS,
    new_weeks: int = NEW_WEEKS,
    active_weeks: int = ACTIVE_WEEKS,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """One row per in-scope customer with ``IN_SCOPE``, ``IS_NEW`` and ``IS_ACTIVE``.

    A customer is new if their earliest clean line, whatever its amount, is
    recent. History is only what the clean lines hold, so a customer who
    returns after a longer absence counts as new, and an old refund makes a
    customer not new. A positive line in the last ``active_weeks`` weeks makes
    a customer active. All comes from a single aggregate over one scan. ``by``
    adds grouping keys (such as the region) kept in front of the customer.
    """
    as_of = as_date(as_of)
    in_scope = _positive_between(weeks_before_date(as_of, in_scope_weeks), as_of)
    active = _positive_between(weeks_before_date(as_of, active_weeks), as_of)
    per_customer = (
        clean.where(F.col("CUSTOMER_CARD_ID").isNotNull())
        .groupBy(*by, "CUSTOMER_CARD_ID")
        .agg(
            F.max(in_scope.cast("int")).alias("_in_scope"),
            F.min("CALENDAR_DT").alias("_first"),
            F.max(active.cast("int")).alias("IS_ACTIVE"),
        )
    )
    new_cutoff = weeks_before_date(as_of, new_weeks)
    return per_customer.where(F.col("_in_scope") == 1).select(
        *by,
        "CUSTOMER_CARD_ID",
        F.lit(1).alias("IN_SCOPE"),
        (F.col("_first") >= F.lit(new_cutoff)).cast("int").alias("IS_NEW"),
        F.col("IS_ACTIVE").cast("int").alias("IS_ACTIVE"),
    )


def customer_status_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label how each customer moved between two status tables.

    'entered' (only after), 'left' (only before), then among customers in
    both: 'became_active', 'became_inactive', 'no_longer_new', 'same'.
    """
    b = before.select(
        "CUSTOMER_CARD_ID",
        F.col("IS_ACTIVE").alias("IS_ACTIVE_1"),
        F.col("IS_NEW").alias("IS_NEW_1"),
        F.lit(True).alias("_in_1"),
    )
    a = after.select(
        "CUSTOMER_CARD_ID",
        F.col("IS_ACTIVE").alias("IS_ACTIVE_2"),
        F.col("IS_NEW").alias("IS_NEW_2"),
        F.lit(True).alias("_in_2"),
    )
    both = b.join(a, "CUSTOMER_CARD_ID", "full")
    change = (
        F.when(F.col("_in_1").isNull(), "entered")
        .when(F.col("_in_2").isNull(), "left")
        .when((F.col("IS_ACTIVE_1") == 0) & (F.col("IS_ACTIVE_2") == 1), "became_active")
        .when((F.col("IS_ACTIVE_1") == 1) & (F.col("IS_ACTIVE_2") == 0), "became_inactive")
        .when((F.col("IS_NEW_1") == 1) & (F.col("IS_NEW_2") == 0), "no_longer_new")
        .otherwise("same")
    )
    return both.select(
        "CUSTOMER_CARD_ID", "IS_ACTIVE_1", "IS_NEW_1", "IS_ACTIVE_2", "IS_NEW_2", change.alias("CHANGE")
    )


def unit_hash(seed: int, col: str) -> F.Column:
    """A uniform number in [0, 1) from ``seed`` and a key alone (53 bits of xxhash64)."""
    h = F.xxhash64(F.lit(int(seed)), F.col(col))
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def control_group_assignment(status: DataFrame, share: float = 0.1, seed: int = 20310731) -> DataFrame:
    """Split customers into test (0) and control (1); new customers never go to control.

    The draw depends only on the seed and the customer's ID, so the same
    seed gives the same groups and adding customers changes no one else.
    """
    draw = unit_hash(seed, "CUSTOMER_CARD_ID")
    control = F.when(F.col("IS_NEW") == 1, F.lit(0)).otherwise((draw < F.lit(share)).cast("int"))
    return status.select("CUSTOMER_CARD_ID", "IS_NEW", control.alias("CONTROL"))


def customer_weekly_history(clean: DataFrame) -> DataFrame:
    """Purchase history per customer and ad week: lines, baskets, shopping days, sales and margin.

    The weekly panel a lifetime-value model is trained on; one grouped
    aggregate (distinct counts planned in two partial stages).
    """
    return clean.groupBy("CUSTOMER_CARD_ID", "YEAR_WK").agg(
        F.count("*").alias("LINES"),
        F.count_distinct("TRANSACTION_RK").alias("BASKETS"),
        F.count_distinct("CALENDAR_DT").alias("SHOPPING_DAYS"),
        F.sum("SELLING_RETAIL_AMT").alias("SALES"),
        F.sum("E2E_MARGIN").alias("MARGIN"),
    )


def customer_status_history(
    days: DataFrame,
    as_of,
    dates: int = IN_SCOPE_WEEKS,
    history_weeks: int = HISTORY_WEEKS,
    in_scope_weeks: int = IN_SCOPE_WEEKS,
    new_weeks: int = NEW_WEEKS,
    active_weeks: int = ACTIVE_WEEKS,
) -> DataFrame:
    """Customer status on the last ``dates`` weekly status dates, as runs of dates with the same flags.

    ``days`` has one row per ``CUSTOMER_CARD_ID`` and ``CALENDAR_DT`` with a
    clean line, and ``BOUGHT`` if one of its amounts is positive. Each day
    decides the status over a stretch of later dates: a purchase keeps the
    customer in scope and active for some weeks, and any line makes them old
    rather than new until it leaves the history. So a day only adds change
    points at the ends of its stretches, and a running sum over a customer's
    change points gives the status on all dates in one pass.
    """
    first = weeks_before_date(as_date(as_of), dates - 1)
    since = F.datediff("CALENDAR_DT", F.lit(first))

    def stretch(flag: str, counts, from_day: int, weeks: int) -> list:
        # Numbers of the first status date on or after the day the stretch begins, and of the one after its end.
        start, end = F.ceil((since + from_day) / 7), F.floor(since / 7) + weeks + 1
        deltas = [F.when(counts, delta).otherwise(0) for delta in (1, -1)]
        return [
            F.struct(
                F.greatest(at, F.lit(0)).cast("int").alias("at"),
                *[(delta if name == flag else F.lit(0)).alias(name) for name in ("scope", "active", "old")],
            )
            for at, delta in zip((start, end), deltas)
        ]

    bought, any_line = F.col("BOUGHT"), F.lit(True)
    points = F.array(
        *stretch("scope", bought, 0, min(in_scope_weeks, history_weeks)),
        *stretch("active", bought, 0, min(active_weeks, history_weeks)),
        *stretch("old", any_line, 7 * new_weeks + 1, history_weeks),
    )
    changes = (
        days.select("CUSTOMER_CARD_ID", F.explode(points).alias("p"))
        .where(F.col("p.at") < dates)
        .groupBy("CUSTOMER_CARD_ID", "p.at")
        .agg(*[F.sum(f"p.{name}").alias(name) for name in ("scope", "active", "old")])
    )
    in_order = Window.partitionBy("CUSTOMER_CARD_ID").orderBy("at")
    scope, active, old = (F.sum(name).over(in_order) > 0 for name in ("scope", "active", "old"))
    status = F.when(scope, F.struct((~old).cast("int").alias("IS_NEW"), active.cast("int").alias("IS_ACTIVE")))
    runs = (
        changes.select("CUSTOMER_CARD_ID", "at", status.alias("status"))
        .withColumn("before", F.lag("status").over(in_order))
        .where(~F.col("status").eqNullSafe(F.col("before")))
        .withColumn("end", F.lead("at", 1, dates).over(in_order))
        .where(F.col("status").isNotNull())
    )
    on = lambda number: F.date_add(F.lit(first), (7 * number).cast("int"))
    return runs.select(
        "CUSTOMER_CARD_ID", on(F.col("at")).alias("VALID_FROM"), on(F.col("end") - 1).alias("VALID_TO"), "status.*"
    )
