"""Repair of the raw day calendar into a day -> ad week / quarter / period table.

The raw calendar is trusted before a cut-off day (``fix_dt``); from then on
its fiscal year, week, quarter and period are blanked and re-derived from the
day's position in its fiscal year. Listed date ranges (``week_overrides``)
relabel the first week of a year. Precedence for ``YEAR_WK``: override, then
source key, then imputed key; for ``year``, ``week``, ``QUARTER`` and
``PERIOD``: source before the cut-off, imputed from it on.

The imputation is pure date arithmetic (see :mod:`basketry.functions.fiscal`),
so no stage joins the calendar to itself. The calendar is a fixed-size
dimension (days x regions); its only windows are per-week or over one row
per week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.fiscal import fiscal_fields, fiscal_year_of, fiscal_year_start
from basketry.functions.keys import region_matches

RAW_CALENDAR_COLUMNS = [
    "CALENDAR_DT",
    "AD_WEEK_NO",
    "AD_WEEK_END_DT",
    "REGION_DESC",
    "FISCAL_YEAR_NO",
    "CAL_YEAR_NO",
    "CAL_MONTH_NO",
    "CAL_QTR_NO",
    "DAY_OF_WEEK_NM",
    "FISCAL_QTR_NO",
    "FISCAL_PER",
]

MASKED_COLUMNS = [
    "CALENDAR_DT",
    "YEAR_WK",
    "year",
    "week",
    "CAL_YEAR_NO",
    "CAL_MONTH_NO",
    "CAL_QTR_NO",
    "DAY_OF_WEEK_NM",
    "QUARTER",
    "PERIOD",
]

AD_CALENDAR_COLUMNS = ["YEAR_WK", "CALENDAR_DT"] + MASKED_COLUMNS[2:] + ["ad_week_start_date", "YEAR_WK_PREV"]

# Calendar attributes a sales line receives (everything but the day itself).
LINE_CALENDAR_COLUMNS = [c for c in AD_CALENDAR_COLUMNS if c != "CALENDAR_DT"]

IMPUTED_FIELDS = ["YEAR_WK", "year", "week", "QUARTER", "PERIOD"]


def raw_day(col: str | Column = "CALENDAR_DT") -> Column:
    """The raw calendar's day text (``D2030-05-02``) as a date; NULL if unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "D", "").try_cast("date")


def _fiscal_year_number(df: DataFrame) -> Column:
    """Year of ``FISCAL_YEAR_NO`` as an integer: '2030', a date text, or an integer column."""
    dtype = df.schema["FISCAL_YEAR_NO"].dataType
    c = F.col("FISCAL_YEAR_NO")
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return c.cast("int")
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.year(c)
    return F.year(c.try_cast("date"))


def calendar_normalize(calendar_days: DataFrame, region: str) -> DataFrame:
    """Keep one region's raw rows, parse the day and build the source ``year``/``week``/``YEAR_WK``.

    Region matching ignores case on both sides; repeated rows stay.
    ``week`` is ``AD_WEEK_NO`` left-padded to two characters (99 stays 99).
    """
    df = calendar_days.where(region_matches("REGION_DESC", region)).select(*RAW_CALENDAR_COLUMNS)
    year = _fiscal_year_number(df)
    df = df.withColumn("CALENDAR_DT", raw_day("CALENDAR_DT"))
    week = F.lpad(F.col("AD_WEEK_NO").cast("string"), 2, "0")
    return df.withColumns(
        {
            "year": year,
            "week": week,
            "YEAR_WK": F.concat(year.cast("string"), week),
        }
    )


def override_days(week_overrides: DataFrame) -> DataFrame:
    """One row per day covered by an override range, with the smallest matching ``YEAR_WK``.

    Ranges are inclusive; a NULL bound matches nothing. Expanding the few
    ranges into days turns the range lookup into an equi-join.
    """
    valid = week_overrides.where(
        F.col("START_DT").isNotNull()
        & F.col("END_DT").isNotNull()
        & (F.col("START_DT") <= F.col("END_DT"))
    )
    return (
        valid.select(
            F.explode(F.sequence("START_DT", "END_DT", F.expr("INTERVAL 1 DAY"))).alias("CALENDAR_DT"),
            "YEAR_WK",
        )
        .groupBy("CALENDAR_DT")
        .agg(F.min("YEAR_WK").alias("_override_wk"))
    )


def calendar_override(normalized: DataFrame, week_overrides: DataFrame) -> DataFrame:
    """Relabel days inside listed ranges with the range's ``YEAR_WK``; nothing else changes."""
    cols = normalized.columns
    return (
        normalized.join(override_days(week_overrides), "CALENDAR_DT", "left")
        .withColumn("YEAR_WK", F.coalesce("_override_wk", "YEAR_WK"))
        .select(*cols)
    )


def calendar_mask(overridden: DataFrame, fix_dt) -> DataFrame:
    """Blank untrusted fiscal fields from ``fix_dt`` on and drop exact repeats.

    ``QUARTER`` is the source ``FISCAL_QTR_NO`` and ``PERIOD`` the source
    ``FISCAL_PER``. ``YEAR_WK`` is deliberately not masked.
    """
    untrusted = F.col("CALENDAR_DT") >= F.lit(fix_dt)

    def keep(c: str) -> Column:
        return F.when(untrusted, F.lit(None)).otherwise(F.col(c))

    return overridden.select(
        "CALENDAR_DT",
        "YEAR_WK",
        keep("year").alias("year"),
        keep("week").alias("week"),
        "CAL_YEAR_NO",
        "CAL_MONTH_NO",
        "CAL_QTR_NO",
        "DAY_OF_WEEK_NM",
        keep("FISCAL_QTR_NO").alias("QUARTER"),
        keep("FISCAL_PER").alias("PERIOD"),
    ).distinct()


def calendar_impute(masked: DataFrame, fix_dt) -> DataFrame:
    """Fiscal fields of each distinct day on or after ``fix_dt`` from its position in the year."""
    days = masked.select("CALENDAR_DT").where(F.col("CALENDAR_DT") >= F.lit(fix_dt)).distinct()
    fields = fiscal_fields("CALENDAR_DT")
    return days.select("CALENDAR_DT", *[fields[c].alias(c) for c in IMPUTED_FIELDS])


def calendar_merge(masked: DataFrame, fix_dt) -> DataFrame:
    """Fill each blank field from the imputed value; non-null source values win.

    The imputed value is a function of the day alone, so this is a
    projection, not a join. Before ``fix_dt`` nothing is imputed.
    """
    fields = fiscal_fields("CALENDAR_DT")
    imputable = F.col("CALENDAR_DT") >= F.lit(fix_dt)
    filled = {c: F.coalesce(F.col(c), F.when(imputable, fields[c])) for c in IMPUTED_FIELDS}
    return masked.withColumns(filled).select(*MASKED_COLUMNS)


def calendar_week_start(merged: DataFrame, partition_cols: list[str] | None = None) -> DataFrame:
    """Drop days without a week key; add each week's first day as ``ad_week_start_date``."""
    keys = list(partition_cols or []) + ["YEAR_WK"]
    return merged.where(F.col("YEAR_WK").isNotNull()).withColumn(
        "ad_week_start_date", F.min("CALENDAR_DT").over(Window.partitionBy(*keys))
    )


def calendar_prev_week(week_start: DataFrame, partition_cols: list[str] | None = None) -> DataFrame:
    """Previous week's key for each week, ordering weeks by their last day (ties by key).

    Works on one row per week, so the ordering window sees a few hundred
    rows per calendar, not one row per day or sale.
    """
    parts = list(partition_cols or [])
    weeks = week_start.groupBy(*parts, "YEAR_WK").agg(F.max("CALENDAR_DT").alias("_last_dt"))
    order = Window.partitionBy(*parts).orderBy("_last_dt", "YEAR_WK")
    return weeks.select(*parts, "YEAR_WK", F.lag("YEAR_WK").over(order).alias("YEAR_WK_PREV"))


def repair_calendar(calendar_days: DataFrame, week_overrides: DataFrame, region: str, fix_dt) -> DataFrame:
    """All repair stages for one region: the ad calendar without its snapshot.

    One row per distinct repaired day row with a week key.
    """
    merged = calendar_merge(
        calendar_mask(calendar_override(calendar_normalize(calendar_days, region), week_overrides), fix_dt),
        fix_dt,
    )
    dated = merged.where(F.col("YEAR_WK").isNotNull())
    # One aggregate per week gives both its first day and, ordered by last
    # day, the previous week; one row per week joins back to the days.
    weeks = dated.groupBy("YEAR_WK").agg(
        F.min("CALENDAR_DT").alias("ad_week_start_date"), F.max("CALENDAR_DT").alias("_last_dt")
    )
    weeks = weeks.withColumn(
        "YEAR_WK_PREV", F.lag("YEAR_WK").over(Window.orderBy("_last_dt", "YEAR_WK"))
    ).drop("_last_dt")
    # Filling blanks can make two raw rows of a day identical; keep one.
    return dated.join(weeks, "YEAR_WK", "inner").select(*AD_CALENDAR_COLUMNS).distinct()


def fiscal_year_bounds(calendar_days: DataFrame) -> DataFrame:
    """Fiscal years containing at least one calendar day (any region), with bounds and week count."""
    years = (
        calendar_days.select(fiscal_year_of(raw_day("CALENDAR_DT")).alias("FISCAL_YEAR"))
        .where(F.col("FISCAL_YEAR").isNotNull())
        .distinct()
    )
    start = fiscal_year_start("FISCAL_YEAR")
    end = fiscal_year_start(F.col("FISCAL_YEAR") + 1)
    n_days = F.datediff(end, start)
    return years.select(
        F.col("FISCAL_YEAR").cast("int").alias("FISCAL_YEAR"),
        start.alias("START_DT"),
        end.alias("END_DT"),
        n_days.cast("int").alias("N_DAYS"),
        (n_days / 7).cast("int").alias("N_WEEKS"),
    )


def calendar_week_check(ad_calendars: DataFrame) -> DataFrame:
    """Per region and fiscal year: week and day counts, short weeks and an OK flag.

    ``ad_calendars`` holds repaired calendars with a ``REGION`` column.
    """
    fy = F.substring("YEAR_WK", 1, 4).try_cast("int")
    week_days = (
        ad_calendars.select("REGION", fy.alias("FISCAL_YEAR"), "YEAR_WK", "CALENDAR_DT")
        .groupBy("REGION", "FISCAL_YEAR", "YEAR_WK")
        .agg(F.count_distinct("CALENDAR_DT").alias("_days"))
    )
    days = (
        ad_calendars.select("REGION", fy.alias("FISCAL_YEAR"), "CALENDAR_DT")
        .groupBy("REGION", "FISCAL_YEAR")
        .agg(F.count_distinct("CALENDAR_DT").alias("N_DAYS"))
    )
    weeks = week_days.groupBy("REGION", "FISCAL_YEAR").agg(
        F.count("*").alias("N_WEEKS"),
        F.count(F.when(F.col("_days") != 7, 1)).alias("SHORT_WEEKS"),
    )
    out = weeks.join(days, ["REGION", "FISCAL_YEAR"])
    ok = (
        F.col("N_WEEKS").isin(52, 53)
        & (F.col("SHORT_WEEKS") == 0)
        & (F.col("N_DAYS") == F.col("N_WEEKS") * 7)
    )
    return out.select(
        "REGION", "FISCAL_YEAR", "N_WEEKS", "N_DAYS", "SHORT_WEEKS", ok.alias("OK")
    )


def calendar_conflicts(calendar_days: DataFrame) -> DataFrame:
    """Days that occur more than once in a region, with row and distinct-row counts.

    Distinct rows are counted by grouping on the full row, where NULLs
    compare equal.
    """
    per_row = calendar_days.groupBy(*RAW_CALENDAR_COLUMNS).agg(F.count("*").alias("_n"))
    return (
        per_row.select(
            F.lower("REGION_DESC").alias("REGION"), raw_day("CALENDAR_DT").alias("CALENDAR_DT"), "_n"
        )
        .groupBy("REGION", "CALENDAR_DT")
        .agg(F.sum("_n").cast("bigint").alias("N_ROWS"), F.count("*").alias("N_DISTINCT"))
        .where(F.col("N_ROWS") > 1)
    )


def calendar_gaps(calendar_days: DataFrame) -> DataFrame:
    """Days missing from each region's raw calendar strictly between its first and last day."""
    days = calendar_days.select(
        F.lower("REGION_DESC").alias("REGION"), raw_day("CALENDAR_DT").alias("CALENDAR_DT")
    ).where(F.col("CALENDAR_DT").isNotNull())
    span = days.groupBy("REGION").agg(F.min("CALENDAR_DT").alias("_lo"), F.max("CALENDAR_DT").alias("_hi"))
    every_day = span.select(
        "REGION",
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("CALENDAR_DT"),
    )
    return every_day.join(days.distinct(), ["REGION", "CALENDAR_DT"], "left_anti")

