"""The preprocessing jobs: ad calendar, product hierarchy, clean lines, customer status.

Each job reads its inputs, builds one lazy plan, and writes its output
through :mod:`basketry.sources.storage`. Fixed-size dimensions (calendar,
hierarchy, store tables) are stored first, so that Spark's planner knows
their size; it broadcasts them, like the tables that grow with the data
(card map, weekly costs), only while they are under its threshold.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.approximate import department_day_sketches, department_reach
from basketry.operators.calendar import LINE_CALENDAR_COLUMNS, repair_calendar
from basketry.operators.customers import STATUS_COLUMNS, customer_status, customer_status_history
from basketry.operators.hierarchy import (
    assert_hierarchy,
    hierarchy_check,
    hierarchy_resolve,
    product_baskets,
    product_in_region,
    product_with_family,
    regional_basket_counts,
)
from basketry.operators.transactions import (
    MARGIN_COLUMNS,
    PRODUCT_COLUMNS,
    STORE_COLUMNS,
    card_map,
    cost_dedup,
    price_units,
    store_latest,
    store_map,
    txn_known_customers,
    txn_window,
    txn_with_banner,
    txn_with_calendar,
    txn_with_customer,
    txn_with_margin,
    txn_with_product,
    txn_with_store,
)
from basketry.params import REGIONS, RunParams, weeks_before_date
from basketry.sources import catalog
from basketry.sources.schemas import COST_WEEKS, TXN_COLUMNS, TXN_LINES
from basketry.sources.storage import (
    replace_partitions,
    replace_table,
    session_setting,
    snapshot,
    write_checked,
)
from basketry.sources.tables import RetailTables, path_readable, read_table, table_path


@dataclass(frozen=True)
class OutputPaths:
    """Where one run's outputs go: ``<root>/<region>/<as_of>/<job>``."""

    root: str
    region: str
    as_of: dt.date

    def job(self, name: str) -> str:
        return os.path.join(self.root, self.region, self.as_of.isoformat(), name)

    @property
    def snapshots(self) -> str:
        return os.path.join(self.root, self.region, self.as_of.isoformat(), "_snapshots")


def build_ad_calendar(tables: RetailTables, params: RunParams, snapshot_dir: str) -> DataFrame:
    """Repair the region's raw calendar and keep it as a snapshot; returns the re-read snapshot."""
    cal = repair_calendar(tables.calendar_days, tables.week_overrides, params.region, params.fix_dt)
    return snapshot(cal, f"ad_calendar_{params.region}", snapshot_dir)


def hierarchy_inputs(
    tables: RetailTables, params: RunParams, counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Product rows of the region, and the same rows with price family and recent basket count.

    ``counts`` may carry the region's basket counts when several regions
    were counted in one pass.
    """
    in_region = product_in_region(tables.products, tables.outlets, params.region)
    with_family = product_with_family(in_region, tables.price_families)
    baskets = product_baskets(
        with_family,
        tables.txn_lines,
        params.region,
        params.weeks_back(params.basket_weeks),
        params.as_of,
        counts=counts,
    )
    return in_region, baskets


def build_product_hierarchy(
    tables: RetailTables,
    params: RunParams,
    output_path: str,
    snapshot_dir: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Resolve one parent path per item of the region, check it, and write it.

    The items with family and basket counts are snapshotted, so the
    resolution starts from stored rows; the written rows are checked (one
    row per kept item) before they replace the output. A failed check or an empty result leaves the
    existing output untouched.
    """
    in_region, baskets = hierarchy_inputs(tables, params, counts)
    baskets = snapshot(baskets, f"product_baskets_{params.region}", snapshot_dir)
    resolved = hierarchy_resolve(baskets)
    return write_checked(
        resolved,
        output_path,
        allow_empty=False,
        check=lambda written: assert_hierarchy(hierarchy_check(written, in_region)),
    )


def clean_chain_steps(
    tables: RetailTables,
    params: RunParams,
    ad_calendar: DataFrame,
    hierarchy: DataFrame,
    carry: tuple[str, ...] = (),
    cards: DataFrame | None = None,
    costs: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Lazy plans of every step of the cleaning chain for one region and date, in order.

    The last step is the clean lines; the earlier ones serve the drop
    funnel and the lookup reports. ``carry`` names raw columns (such as
    ``LOAD_TS``) to keep beside the clean columns. ``tables.txn_lines`` may
    be a stream: every join is stream-static. ``cards`` and ``costs`` may
    carry stored outputs of :func:`card_map` and :func:`window_costs`.
    """
    steps: dict[str, DataFrame] = {}
    out = txn_window(
        tables.txn_lines,
        region=params.region,
        start=params.history_start,
        end=params.as_of,
        columns=list(TXN_COLUMNS) + list(carry),
    )
    steps["window"] = out
    out = steps["known_customers"] = txn_known_customers(out, params.sentinels)
    out = steps["with_customer"] = txn_with_customer(out, card_map(tables.card_links) if cards is None else cards)
    out = steps["with_calendar"] = txn_with_calendar(out, ad_calendar)
    out = steps["with_product"] = txn_with_product(out, hierarchy)
    out = steps["with_store"] = txn_with_store(out, store_map(tables.outlets))
    out = steps["with_banner"] = txn_with_banner(out, store_latest(tables.outlets))
    costs = window_costs(tables.cost_weeks, ad_calendar, params) if costs is None else costs
    steps["with_margin"] = txn_with_margin(out, costs).select(*MARGIN_COLUMNS, *carry)
    return steps


def window_costs(cost_weeks: DataFrame, ad_calendar: DataFrame, params: RunParams) -> DataFrame:
    """Deduplicated costs of the weeks inside the run's window only.

    Cost rows grow with the data but only weeks of the window can match a
    line, so the cost table is semi-joined to the window's week keys (one
    row per week, broadcast) before it is deduplicated and shuffled.
    """
    weeks = (
        ad_calendar.where(F.col("CALENDAR_DT").between(F.lit(params.history_start), F.lit(params.as_of)))
        .select("YEAR_WK")
        .distinct()
    )
    return cost_dedup(cost_weeks.join(F.broadcast(weeks), "YEAR_WK", "left_semi"))


def clean_lines(
    tables: RetailTables, params: RunParams, ad_calendar: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """The lazy plan of the clean sales lines of one region and date."""
    return clean_chain_steps(tables, params, ad_calendar, hierarchy)["with_margin"]


def process_transactions(
    tables: RetailTables,
    params: RunParams,
    output_path: str,
    ad_calendar: DataFrame,
    hierarchy: DataFrame,
) -> DataFrame:
    """Clean one region's sales lines and replace the table at ``output_path``.

    The table is partitioned by sale day and replaced as a whole (every old
    partition goes, an empty result still replaces it) all at once, so a
    stopped run leaves readers the previous table and a rerun ends with
    exactly this run's rows. Returns the re-read table.
    """
    clean = clean_lines(tables, params, ad_calendar, hierarchy)
    return replace_table(clean, output_path, partition_by=["CALENDAR_DT"], allow_empty=True)


def build_customer_status(clean: DataFrame, params: RunParams, output_path: str) -> DataFrame:
    """Classify the customers of stored clean lines and write the status table.

    An empty result is refused before the existing table is touched.
    """
    status = customer_status(
        clean,
        params.as_of,
        in_scope_weeks=params.in_scope_weeks,
        new_weeks=params.new_weeks,
        active_weeks=params.active_weeks,
    ).select(*STATUS_COLUMNS)
    return write_checked(status, output_path, allow_empty=False)


@dataclass(frozen=True)
class RegionRun:
    """The four outputs of one region's run, and where each job wrote it."""

    ad_calendar: DataFrame
    hierarchy: DataFrame
    clean: DataFrame
    status: DataFrame | None
    paths: dict


def run_region(
    tables: RetailTables, params: RunParams, outputs: OutputPaths, with_status: bool = True
) -> RegionRun:
    """Calendar, hierarchy, clean lines and (optionally) customer status for one region, in order.

    Each job reads the stored output of the one before where it needs it; a
    failing job stops the run and leaves earlier outputs written.
    """
    paths = {
        "build_ad_calendar": outputs.job("ad_calendar"),
        "build_product_hierarchy": outputs.job("product_hierarchy"),
        "process_transactions": outputs.job("clean_lines"),
        "build_customer_status": outputs.job("customer_status"),
    }
    cal = build_ad_calendar(tables, params, outputs.snapshots)
    cal = write_checked(cal, paths["build_ad_calendar"], allow_empty=False)
    hier = build_product_hierarchy(tables, params, paths["build_product_hierarchy"], outputs.snapshots)
    clean = process_transactions(tables, params, paths["process_transactions"], cal, hier)
    status = None
    if with_status:
        status = build_customer_status(clean, params, paths["build_customer_status"])
    return RegionRun(cal, hier, clean, status, paths)


def daily_preprocessing_run(
    tables: RetailTables, run_date, region: str, output_root: str, **param_overrides
) -> DataFrame:
    """Entry point for one run date and region: the four jobs in order, each to its own output.

    ``as_of`` is the day before ``run_date``. Output paths contain the
    region and run date, so runs for other regions or dates never overwrite
    these. Returns one row per job: ``JOB``, ``ROWS_WRITTEN`` (read back)
    and ``OUTPUT_PATH``.
    """
    params = RunParams.for_run_date(run_date, region=region, **param_overrides)
    outputs = OutputPaths(os.path.join(output_root, "run_date=" + str(run_date)), params.region, params.as_of)
    run = run_region(tables, params, outputs)
    spark = tables.txn_lines.sparkSession
    frames = [
        ("build_ad_calendar", run.ad_calendar),
        ("build_product_hierarchy", run.hierarchy),
        ("process_transactions", run.clean),
        ("build_customer_status", run.status),
    ]
    rows = [(job, int(df.count()), run.paths[job]) for job, df in frames]
    return spark.createDataFrame(rows, "JOB string, ROWS_WRITTEN bigint, OUTPUT_PATH string")


@dataclass(frozen=True)
class RegionalDimensions:
    """Calendars and hierarchies of several regions, each row keyed by ``REGION_DESC``."""

    ad_calendar: DataFrame
    hierarchy: DataFrame


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_regional_dimensions(
    tables: RetailTables, as_of, regions, work_root: str, **param_overrides
) -> RegionalDimensions:
    """Each region's repaired calendar and checked hierarchy, materialised and stacked.

    The recent basket counts of all regions come from one scan of the sales
    lines; the per-region work after that is dimension-sized.
    """
    regions = [r.lower() for r in regions]
    base = RunParams(region=regions[0], as_of=as_of, **param_overrides)
    counts = regional_basket_counts(tables.txn_lines, regions, base.weeks_back(base.basket_weeks), base.as_of)
    counts = snapshot(counts, "regional_basket_counts", os.path.join(work_root, "_snapshots"))
    calendars, hierarchies = [], []
    for region in regions:
        params = RunParams(region=region, as_of=as_of, **param_overrides)
        outputs = OutputPaths(work_root, params.region, params.as_of)
        cal = build_ad_calendar(tables, params, outputs.snapshots)
        region_counts = counts.where(F.col("REGION_DESC") == region).select("ITEM_SK", "N_BASKETS")
        hier = build_product_hierarchy(
            tables, params, outputs.job("product_hierarchy"), outputs.snapshots, counts=region_counts
        )
        calendars.append(cal.withColumn("REGION_DESC", F.lit(region)))
        hierarchies.append(hier.withColumn("REGION_DESC", F.lit(region)))
    return RegionalDimensions(_stack(calendars), _stack(hierarchies))


def regional_clean_lines(
    tables: RetailTables, as_of, regions, dims: RegionalDimensions, **param_overrides
) -> DataFrame:
    """Clean lines of several regions in one plan, ``REGION_DESC`` last.

    The sales lines are scanned once for all regions; the calendar and
    hierarchy joins add the region to their keys, so each line meets its own
    region's dimensions. Row for row equal to the union of the
    single-region plans.
    """
    regions = [r.lower() for r in regions]
    params = RunParams(region=regions[0], as_of=as_of, **param_overrides)
    by = ("REGION_DESC",)
    out = txn_window(
        tables.txn_lines,
        region=regions,
        start=params.history_start,
        end=params.as_of,
        columns=list(TXN_COLUMNS) + ["REGION_DESC"],
    )
    out = txn_known_customers(out, params.sentinels)
    out = txn_with_customer(out, card_map(tables.card_links))
    out = txn_with_calendar(out, dims.ad_calendar, by=by)
    out = txn_with_product(out, dims.hierarchy, by=by)
    out = txn_with_store(out, store_map(tables.outlets))
    out = txn_with_banner(out, store_latest(tables.outlets))
    out = txn_with_margin(out, window_costs(tables.cost_weeks, dims.ad_calendar, params))
    return out.select(*MARGIN_COLUMNS, "REGION_DESC")


def write_regional_clean_lines(
    tables: RetailTables, as_of, regions, dims: RegionalDimensions, output_path: str, work_root: str, **param_overrides
) -> DataFrame:
    """Write :func:`regional_clean_lines` into the regions' partitions of the table at ``output_path``.

    The rows are the same, but lines travel between tasks as narrow as they
    can be: the first lookups bring only what the costs are found by, and
    the other attributes of the day, the product and the store are added
    when a line has reached the task that writes it. Lines meet the costs
    dealt out by ad week, so a sale day is in few tasks and needn't be
    gathered again. The calendar, the hierarchy and the stores don't grow
    with the sales and are sent to every task.
    """
    spark = tables.txn_lines.sparkSession
    regions = [r.lower() for r in regions]
    params = RunParams(region=regions[0], as_of=as_of, **param_overrides)
    by = ("REGION_DESC",)
    # A day can have several calendar rows; their numbers tell later which of them a line was paired with.
    days = dims.ad_calendar.withColumn("_day", F.monotonically_increasing_id())
    days = F.broadcast(snapshot(days, "numbered_days", os.path.join(work_root, "_snapshots")))
    hierarchy = F.broadcast(dims.hierarchy)
    banners = F.broadcast(store_latest(tables.outlets))
    columns = [*TXN_COLUMNS, "REGION_DESC"]

    out = txn_window(tables.txn_lines, regions, params.history_start, params.as_of, columns)
    out = txn_with_customer(txn_known_customers(out, params.sentinels), card_map(tables.card_links))
    out = txn_with_calendar(out, days, by, columns=["_day", "YEAR_WK"])
    out = txn_with_product(out, hierarchy, by, columns=["ITEM_NO", "ITEM_UOM_CD"])
    out = txn_with_banner(txn_with_store(out, F.broadcast(store_map(tables.outlets))), banners)

    # Each part of a week writes files of its own for the week's days, so there are no more than there are tasks for.
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // params.history_weeks)

    def dealt_out(df: DataFrame, item) -> DataFrame:
        return df.withColumn("_part", F.pmod(F.hash(item.cast("bigint")), F.lit(parts))).repartition("YEAR_WK", "_part")

    costs = dealt_out(window_costs(tables.cost_weeks, dims.ad_calendar, params), F.col("ITEM_NO"))
    out = dealt_out(out, F.coalesce("ITEM_NO", "ITEM_SK"))  # unknown items have no costs and may be anywhere
    out = txn_with_margin(out, costs, by=("_part",))
    out = out.drop("_part", "YEAR_WK", "ITEM_NO", "ITEM_UOM_CD", "NATIONAL_BANNER_DESC", "PRICE_UNITS")

    out = out.join(days.select("_day", *LINE_CALENDAR_COLUMNS), "_day")
    out = txn_with_banner(txn_with_product(out, hierarchy, by), banners).withColumn("PRICE_UNITS", price_units())
    out = out.select(*MARGIN_COLUMNS, "REGION_DESC")
    with session_setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        return replace_partitions(out, output_path, ["REGION_DESC", "CALENDAR_DT"], regions, cluster=False)


def process_all_regions(
    tables: RetailTables,
    as_of,
    output_path: str,
    regions=REGIONS,
    work_root: str | None = None,
    **param_overrides,
) -> DataFrame:
    """Clean lines of several regions in one table partitioned by region and sale day.

    One plan and one write for all regions; only the written regions'
    partitions are replaced, so rewriting one region leaves the others as
    they were. Returns the whole table
    re-read, region as a column.
    """
    work_root = work_root or output_path.rstrip("/") + ".__work"
    regions = [r.lower() for r in regions]
    dims = build_regional_dimensions(tables, as_of, regions, work_root, **param_overrides)
    return write_regional_clean_lines(tables, as_of, regions, dims, output_path, work_root, **param_overrides)


def customer_status_all_regions(
    tables: RetailTables,
    as_of,
    output_path: str,
    regions=REGIONS,
    work_root: str | None = None,
    **param_overrides,
) -> DataFrame:
    """Customer status of several regions in one table partitioned by ``REGION``.

    Each region is classified from its own clean lines only (the region is a
    grouping key), so a customer shopping in two regions has a row per region.
    """
    work_root = work_root or output_path.rstrip("/") + ".__work"
    regions = [r.lower() for r in regions]
    params = RunParams(region=regions[0], as_of=as_of, **param_overrides)
    dims = build_regional_dimensions(tables, as_of, regions, work_root, **param_overrides)
    clean = regional_clean_lines(tables, as_of, regions, dims, **param_overrides)
    status = customer_status(
        clean,
        params.as_of,
        in_scope_weeks=params.in_scope_weeks,
        new_weeks=params.new_weeks,
        active_weeks=params.active_weeks,
        by=("REGION_DESC",),
    ).select(F.col("REGION_DESC").alias("REGION"), *STATUS_COLUMNS)
    return replace_table(status, output_path, partition_by=["REGION"], allow_empty=False)


def validate_transactions(lines: DataFrame, output_path: str) -> DataFrame:
    """Check raw lines against the feed rules and split them into good and quarantined lines.

    One pass writes one table partitioned by ``QUARANTINED``: the good lines
    are its partition ``QUARANTINED=false``, the quarantined lines (with
    their reason) ``QUARANTINED=true``; together they hold every raw line
    once per occurrence. Returns every line with ``REASON``.
    """
    from basketry.operators.quality import validate_transactions as with_reason

    checked = with_reason(lines)
    tagged = checked.withColumn("QUARANTINED", F.col("REASON").isNotNull())
    # Two partitions only, so each task writes at most two files and nothing needs to be shuffled.
    written = replace_table(tagged, output_path, partition_by=["QUARANTINED"], allow_empty=True, cluster=False)
    return written.select(*checked.columns)


def upsert_transactions_by_day(
    tables: RetailTables,
    params: RunParams,
    table_path: str,
    loaded_after,
    loaded_until,
    ad_calendar: DataFrame,
    hierarchy: DataFrame,
) -> DataFrame:
    """Refresh only the sale days touched by lines that landed in ``(loaded_after, loaded_until]``.

    Each touched day inside the run's window is recomputed from all lines
    landed by ``loaded_until`` before any of them changes; one that has no
    clean lines any more is empty afterwards. Other days are
    untouched. Running the same interval twice changes nothing. Returns the
    table re-read.
    """
    landed = tables.txn_lines.where(F.col("LOAD_TS") <= F.lit(loaded_until))
    touched = (
        landed.where((F.col("REGION_DESC") == F.lit(params.region)) & (F.col("LOAD_TS") > F.lit(loaded_after)))
        .where(F.col("CALENDAR_DT").between(F.lit(params.history_start), F.lit(params.as_of)))
        .select("CALENDAR_DT")
        .distinct()
    )
    days = [row.CALENDAR_DT for row in touched.collect()]  # at most one for each day of the window
    refreshed = replace(tables, txn_lines=landed.where(F.col("CALENDAR_DT").isin(days)))
    fresh = clean_lines(refreshed, params, ad_calendar, hierarchy)
    return replace_partitions(fresh, table_path, ["CALENDAR_DT"], [day.isoformat() for day in days])


def customer_days(tables: RetailTables, params: RunParams, ad_calendar: DataFrame, start) -> DataFrame:
    """Days from ``start`` on with a clean line of each customer, and whether one has a positive amount (``BOUGHT``).

    Takes only those steps of the cleaning chain that decide which lines
    remain. Lines are reduced to one row per card and day before they meet
    the card map.
    """
    lines = txn_known_customers(txn_window(tables.txn_lines, params.region, start, params.as_of), params.sentinels)
    lines = lines.join(ad_calendar.select("CALENDAR_DT"), "CALENDAR_DT", "left_semi")
    stores = store_map(tables.outlets).where(F.col("STORE_PHYSICAL_LOCATION_NO").isNotNull())
    lines = txn_with_store(lines, stores.dropDuplicates(["_outlet_key"])).where("STORE_PHYSICAL_LOCATION_NO IS NOT NULL")
    by_card = lines.groupBy("CUSTOMER_CARD_SK", "CALENDAR_DT").agg(F.max(F.col("SELLING_RETAIL_AMT") > 0).alias("BOUGHT"))
    return (
        txn_with_customer(by_card, card_map(tables.card_links))
        .groupBy("CUSTOMER_CARD_ID", "CALENDAR_DT")
        .agg(F.max("BOUGHT").alias("BOUGHT"))
    )


def build_customer_status_history(
    tables: RetailTables, params: RunParams, output_path: str, ad_calendar: DataFrame, dates: int = 104
) -> DataFrame:
    """Backfill the status of the region's customers on the last ``dates`` weekly status dates and write it.

    On every date it equals the status job's result for that date, which
    looks back over a history of its own, so older lines are read, too.
    """
    oldest = params.weeks_back(dates - 1 + params.history_weeks)
    history = customer_status_history(
        customer_days(tables, params, ad_calendar, oldest),
        params.as_of,
        dates,
        params.history_weeks,
        params.in_scope_weeks,
        params.new_weeks,
        params.active_weeks,
    )
    return write_checked(history, output_path)


def restate_clean_transactions(
    outlets: DataFrame, cost_weeks: DataFrame, hierarchy: DataFrame, path: str
) -> DataFrame:
    """Bring the stored clean lines at ``path`` up to today's hierarchy, banners and costs.

    Products, banner, price and margin are looked up anew for every stored
    line; customers, calendar and store numbers stay. The raw sales lines
    aren't read. The table is replaced as a whole and returned re-read.
    """
    stored = hierarchy.sparkSession.read.parquet(path)
    kept = [c for c in STORE_COLUMNS if c not in PRODUCT_COLUMNS]
    lines = txn_with_product(stored.select(*kept), hierarchy)
    lines = txn_with_store(lines, store_map(outlets))
    lines = txn_with_banner(lines, store_latest(outlets))
    lines = txn_with_margin(lines, cost_dedup(cost_weeks)).select(*MARGIN_COLUMNS)
    return replace_table(lines, path, partition_by=["CALENDAR_DT"])


def publish_clean_transactions(
    tables: RetailTables, params: RunParams, name: str, root: str, ad_calendar: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Clean one region's sales lines and publish them as catalog table ``name``, bucketed by customer.

    Reports by customer, such as the status, need no shuffle on it. Returns the table, read by name.
    """
    return catalog.publish(clean_lines(tables, params, ad_calendar, hierarchy), name, root, "CUSTOMER_CARD_ID")


class MissingDatasets(FileNotFoundError):
    """Regions were left out because these datasets of theirs can't be opened."""

    def __init__(self, paths: list[str]):
        super().__init__("missing datasets: " + ", ".join(paths))
        self.paths = paths


def region_dataset(root: str, kind: str, region: str) -> str:
    """Where a region's own dataset lies: ``<root>/<kind>_<region>.parquet``."""
    return table_path(root, f"{kind}_{region}")


def process_region_datasets(
    tables: RetailTables, datasets_root: str, as_of, output_path: str, work_root: str, regions=REGIONS, **param_overrides
) -> DataFrame:
    """Run the clean-lines job for each region from that region's own sales and cost datasets.

    The datasets are found by region name (kinds ``txn_lines`` and
    ``cost_weeks``); the other tables are shared. Each region's partitions
    are replaced on their own, so a region with a missing dataset keeps what
    it had and the others are written; then :class:`MissingDatasets` names
    what is missing. Returns the whole table, ``REGION_DESC`` as a column.
    """
    spark = tables.outlets.sparkSession
    missing, written = [], None
    for region in [r.lower() for r in regions]:
        sales, costs = (region_dataset(datasets_root, kind, region) for kind in ("txn_lines", "cost_weeks"))
        absent = [path for path in (sales, costs) if not path_readable(spark, path)]
        if absent:
            missing += absent
            continue
        own = replace(
            tables, txn_lines=read_table(spark, sales, TXN_LINES), cost_weeks=read_table(spark, costs, COST_WEEKS)
        )
        params = RunParams(region=region, as_of=as_of, **param_overrides)
        outputs = OutputPaths(work_root, region, params.as_of)
        cal = build_ad_calendar(own, params, outputs.snapshots)
        hier = build_product_hierarchy(own, params, outputs.job("product_hierarchy"), outputs.snapshots)
        dims = RegionalDimensions(*(df.withColumn("REGION_DESC", F.lit(region)) for df in (cal, hier)))
        written = write_regional_clean_lines(own, as_of, [region], dims, output_path, work_root, **param_overrides)
    if missing:
        raise MissingDatasets(missing)
    return written


def build_department_reach(clean: DataFrame, sketches_path: str, as_of, weeks: tuple[int, ...] = (8, 12, 104)) -> DataFrame:
    """Store one customer summary per day and department, and estimate each department's reach over several windows.

    The estimates read the stored summaries only, so any other run of days
    can be answered later without the lines.
    """
    sketches = replace_table(department_day_sketches(clean), sketches_path)
    windows = [
        department_reach(sketches, weeks_before_date(as_of, n), as_of).withColumn("WEEKS", F.lit(n)) for n in weeks
    ]
    return _stack(windows).select("LVL1_ID", "WEEKS", "APPROX_CUSTOMERS")
