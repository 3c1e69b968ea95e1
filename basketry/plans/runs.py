"""Every job and report run over a folder of raw tables with the default parameters.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``<name>.parquet`` for the raw inputs, and returns a DataFrame. Outputs
that the jobs write go to a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``). These are the entry points a
scheduler or a notebook calls; the operators they compose live in
:mod:`basketry.operators` and take parameters explicitly.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import approximate, calendar, customers, hierarchy, market, quality, reports, transactions
from basketry.operators.changes import table_changes
from basketry.operators.households import customer_identity_components as _households
from basketry.params import REGIONS, RunParams
from basketry.plans import diagnostics, jobs
from basketry.sources import catalog, storage
from basketry.sources.schemas import RAW_SCHEMAS
from basketry.sources.tables import load_tables, read_txn_lines, table_path
from basketry.sources.tables import table_readable as _table_readable


def run_root(spark: SparkSession) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder."""
    return os.path.join(storage.work_dir(spark), "basketry-runs", storage.unique_suffix())


class RegionContext:
    """Inputs, parameters and lazily built dimensions of one region's run."""

    def __init__(self, spark: SparkSession, tables_dir: str, params: RunParams | None = None, root: str | None = None):
        self.tables = load_tables(spark, tables_dir)
        self.params = params or RunParams()
        self.outputs = jobs.OutputPaths(root or run_root(spark), self.params.region, self.params.as_of)

    @cached_property
    def ad_calendar(self) -> DataFrame:
        return jobs.build_ad_calendar(self.tables, self.params, self.outputs.snapshots)

    @cached_property
    def hierarchy(self) -> DataFrame:
        return jobs.build_product_hierarchy(
            self.tables, self.params, self.outputs.job("product_hierarchy"), self.outputs.snapshots
        )

    @cached_property
    def steps(self) -> dict[str, DataFrame]:
        return jobs.clean_chain_steps(self.tables, self.params, self.ad_calendar, self.hierarchy)

    @property
    def clean(self) -> DataFrame:
        return self.steps["with_margin"]

    @property
    def status(self) -> DataFrame:
        p = self.params
        return customers.customer_status(
            self.clean, p.as_of, p.in_scope_weeks, p.new_weeks, p.active_weeks
        ).select(*customers.STATUS_COLUMNS)

    @cached_property
    def in_region(self) -> DataFrame:
        return hierarchy.product_in_region(self.tables.products, self.tables.outlets, self.params.region)

    @cached_property
    def with_family(self) -> DataFrame:
        return hierarchy.product_with_family(self.in_region, self.tables.price_families)

    @cached_property
    def baskets(self) -> DataFrame:
        p = self.params
        return hierarchy.product_baskets(
            self.with_family, self.tables.txn_lines, p.region, p.weeks_back(p.basket_weeks), p.as_of
        )

    def normalized_calendar(self) -> DataFrame:
        return calendar.calendar_normalize(self.tables.calendar_days, self.params.region)

    def overridden_calendar(self) -> DataFrame:
        return calendar.calendar_override(self.normalized_calendar(), self.tables.week_overrides)

    def masked_calendar(self) -> DataFrame:
        return calendar.calendar_mask(self.overridden_calendar(), self.params.fix_dt)

    def merged_calendar(self) -> DataFrame:
        return calendar.calendar_merge(self.masked_calendar(), self.params.fix_dt)


# ---------------------------------------------------------------- scans and sinks


def table_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_txn_lines(spark, table_path(tables_dir, "txn_lines"), region=RunParams().region)


def table_readable(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = [table_path(tables_dir, name) for name in RAW_SCHEMAS]
    paths.append(table_path(tables_dir, "no_such_table"))
    return _table_readable(spark, paths)


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    return storage.snapshot(transactions.cost_dedup(ctx.tables.cost_weeks), "cost_dedup", ctx.outputs.snapshots)


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    p = ctx.params
    lines = transactions.txn_window(ctx.tables.txn_lines, p.region, p.history_start, p.as_of)
    return storage.write_partitioned(lines, ctx.outputs.job("window_lines"))


def write_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    return storage.write_checked(ctx.status, ctx.outputs.job("customer_status"), allow_empty=False)


# ---------------------------------------------------------------- calendar


def calendar_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).normalized_calendar()


def calendar_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).overridden_calendar()


def calendar_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).masked_calendar()


def calendar_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    return calendar.calendar_impute(ctx.masked_calendar(), ctx.params.fix_dt)


def calendar_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).merged_calendar()


def calendar_week_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.calendar_week_start(RegionContext(spark, tables_dir).merged_calendar())


def calendar_prev_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    starts = calendar.calendar_week_start(RegionContext(spark, tables_dir).merged_calendar())
    return calendar.calendar_prev_week(starts)


def build_ad_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).ad_calendar


def fiscal_year_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.fiscal_year_bounds(load_tables(spark, tables_dir).calendar_days)


def calendar_week_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load_tables(spark, tables_dir)
    p = RunParams()
    parts = [
        calendar.repair_calendar(tables.calendar_days, tables.week_overrides, region, p.fix_dt).withColumn(
            "REGION", F.lit(region)
        )
        for region in REGIONS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return calendar.calendar_week_check(out)


def calendar_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.calendar_conflicts(load_tables(spark, tables_dir).calendar_days)


def calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.calendar_gaps(load_tables(spark, tables_dir).calendar_days)


# ---------------------------------------------------------------- product hierarchy


def product_in_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).in_region


def product_with_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).with_family


def product_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).baskets


def hierarchy_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.hierarchy_resolve(RegionContext(spark, tables_dir).baskets)


def hierarchy_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    return hierarchy.hierarchy_check(hierarchy.hierarchy_resolve(ctx.baskets), ctx.in_region)


def build_product_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).hierarchy


def hierarchy_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.hierarchy_conflicts(RegionContext(spark, tables_dir).baskets)


def approx_item_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = RunParams()
    lines = load_tables(spark, tables_dir).txn_lines
    return approximate.approx_item_baskets(lines, p.region, p.weeks_back(p.basket_weeks), p.as_of)


# ---------------------------------------------------------------- cleaning chain


def txn_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = RunParams()
    lines = load_tables(spark, tables_dir).txn_lines
    return transactions.txn_window(lines, p.region, p.history_start, p.as_of)


def txn_known_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    p = ctx.params
    lines = transactions.txn_window(ctx.tables.txn_lines, p.region, p.history_start, p.as_of)
    return transactions.txn_known_customers(lines, p.sentinels)


def card_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.card_map(load_tables(spark, tables_dir).card_links)


def txn_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    p = ctx.params
    lines = transactions.txn_known_customers(
        transactions.txn_window(ctx.tables.txn_lines, p.region, p.history_start, p.as_of), p.sentinels
    )
    return transactions.txn_with_customer(lines, transactions.card_map(ctx.tables.card_links))


def txn_with_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).steps["with_calendar"]


def txn_with_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).steps["with_product"]


def txn_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).steps["with_product"]


def txn_with_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).steps["with_store"]


def store_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.store_latest(load_tables(spark, tables_dir).outlets)


def txn_with_banner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).steps["with_banner"]


def cost_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions.cost_dedup(load_tables(spark, tables_dir).cost_weeks)


def txn_with_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).clean


def process_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    return jobs.process_transactions(
        ctx.tables, ctx.params, ctx.outputs.job("clean_lines"), ctx.ad_calendar, ctx.hierarchy
    )


def process_all_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_root(spark)
    return jobs.process_all_regions(
        load_tables(spark, tables_dir), RunParams().as_of, os.path.join(root, "clean_lines_all_regions"),
        work_root=os.path.join(root, "work"),
    )


def daily_preprocessing_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    from basketry.params import DEFAULT_REGION, DEFAULT_RUN_DATE

    return jobs.daily_preprocessing_run(
        load_tables(spark, tables_dir), DEFAULT_RUN_DATE, DEFAULT_REGION, run_root(spark)
    )


# ---------------------------------------------------------------- customers


def customers_in_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    return customers.customers_in_scope(ctx.clean, ctx.params.as_of, ctx.params.in_scope_weeks)


def customers_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).status.select("CUSTOMER_CARD_ID", "IN_SCOPE", "IS_NEW")


def customers_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RegionContext(spark, tables_dir).status.select("CUSTOMER_CARD_ID", "IS_ACTIVE")


def build_customer_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    clean = jobs.process_transactions(
        ctx.tables, ctx.params, ctx.outputs.job("clean_lines"), ctx.ad_calendar, ctx.hierarchy
    )
    return jobs.build_customer_status(clean, ctx.params, ctx.outputs.job("customer_status"))


def customer_status_all_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_root(spark)
    return jobs.customer_status_all_regions(
        load_tables(spark, tables_dir), RunParams().as_of, os.path.join(root, "customer_status_all_regions"),
        work_root=os.path.join(root, "work"),
    )


def weekly_runs(spark: SparkSession, tables_dir: str, *dates: dt.date) -> list[RegionContext]:
    """Contexts of several as-of dates, which share one repaired calendar: it doesn't depend on the date."""
    root = run_root(spark)
    found = [RegionContext(spark, tables_dir, RunParams(as_of=day), root=root) for day in dates]
    for ctx in found[1:]:
        ctx.__dict__["ad_calendar"] = found[0].ad_calendar
    return found


def customer_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    path = ctx.outputs.job("customer_status_history")
    return jobs.build_customer_status_history(ctx.tables, ctx.params, path, ctx.ad_calendar)


def clean_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    name = f"clean_lines_{storage.unique_suffix()}"
    for ctx in weekly_runs(spark, tables_dir, dt.date(2031, 7, 24), dt.date(2031, 7, 31)):
        root = ctx.outputs.job("clean_lines_versions")
        jobs.publish_clean_transactions(ctx.tables, ctx.params, name, root, ctx.ad_calendar, ctx.hierarchy)
    before, after = catalog.versions(spark, name)
    return table_changes(spark.table(before), spark.table(after))


def customer_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    before, after = weekly_runs(spark, tables_dir, dt.date(2031, 7, 24), dt.date(2031, 7, 31))
    return customers.customer_status_changes(before.status, after.status)


def control_group_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.control_group_assignment(RegionContext(spark, tables_dir).status)


def customer_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load_tables(spark, tables_dir)
    return _households(tables.card_links, tables.txn_lines)


# ---------------------------------------------------------------- reports


def _report(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(RegionContext(spark, tables_dir).clean)

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


weekly_banner_sales = _report(reports.weekly_banner_sales)
week_over_week_sales = _report(reports.week_over_week_sales)
sales_by_fiscal_period = _report(reports.sales_by_fiscal_period)
margin_by_hierarchy_level = _report(reports.margin_by_hierarchy_level)
basket_totals = _report(reports.basket_totals)
top_items_per_category = _report(reports.top_items_per_category)
promo_share_by_week = _report(reports.promo_share_by_week)
new_customer_cohorts = _report(reports.new_customer_cohorts)
cost_coverage_by_week = _report(reports.cost_coverage_by_week)
approx_weekly_distinct_customers = _report(approximate.approx_weekly_distinct_customers)
customer_weekly_history = _report(customers.customer_weekly_history)
lifetime_value_curves = _report(reports.lifetime_value_curves)
category_associations = _report(market.category_associations)
price_elasticity = _report(market.price_elasticity)
promo_cannibalization = _report(market.promo_cannibalization)


def weekly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    return reports.weekly_active_customers(ctx.clean, ctx.ad_calendar, ctx.params.active_weeks)


def approx_department_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    return jobs.build_department_reach(ctx.clean, ctx.outputs.job("department_day_customers"), ctx.params.as_of)


def approx_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_spend_quantiles(reports.basket_totals(RegionContext(spark, tables_dir).clean))


def txn_with_banner_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    return reports.banner_at_sale(ctx.clean, ctx.tables.outlets)


def store_banner_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_banner_history(load_tables(spark, tables_dir).outlets)


def late_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_lines_report(load_tables(spark, tables_dir).txn_lines)


# ---------------------------------------------------------------- data quality


def dimension_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return quality.dimension_key_check(
        t.card_links, t.calendar_days, t.week_overrides, t.outlets, t.products, t.price_families, t.cost_weeks
    )


def card_map_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return quality.card_map_conflicts(t.card_links, t.txn_lines)


def txn_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.txn_duplicate_lines(load_tables(spark, tables_dir).txn_lines)


def cost_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cost_conflicts(load_tables(spark, tables_dir).cost_weeks)


def validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.validate_transactions(
        load_tables(spark, tables_dir).txn_lines, os.path.join(run_root(spark), "validated_lines")
    )


def txn_drop_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    return diagnostics.txn_drop_funnel(ctx.tables, ctx.params, ctx.ad_calendar, ctx.hierarchy)


def unmatched_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = RegionContext(spark, tables_dir)
    return diagnostics.unmatched_keys_report(ctx.tables, ctx.params, ctx.ad_calendar, ctx.hierarchy)


def customer_value_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from basketry.operators.value_model import customer_value_model as model

    ctx = RegionContext(spark, tables_dir)
    # Training and scoring both read the purchases several times.
    purchases = ctx.clean.select("CUSTOMER_CARD_ID", "CALENDAR_DT", "TRANSACTION_RK", "SELLING_RETAIL_AMT")
    return model(storage.snapshot(purchases, "purchases", ctx.outputs.snapshots), ctx.params.as_of)
