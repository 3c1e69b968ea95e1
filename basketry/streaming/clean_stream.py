"""Streaming variants of the cleaning job and the tables it feeds.

Raw sales lines land as Parquet files in a landing folder; Spark's file
source reads them as a stream (oldest first) with the declared schema, and
every micro-batch passes the same cleaning chain as the batch job, joined to
static dimensions. Sinks are exactly-once:

* clean lines go to Spark's Parquet file sink, whose commit log lets
  readers see only committed batches, however often the query is stopped
  and restarted from its checkpoint;
* per-customer state (first appearance, status) is a streaming aggregate
  kept in the checkpointed state store; each batch's changed rows are
  written to ``batch=<id>`` folders (a rerun batch overwrites its own
  folder) and readers take each key's row from its latest batch;
* weekly banner sales apply an explicit lateness rule: a line landing
  after its week's close goes to a late-lines output and never changes the
  week, and each batch recomputes only the weeks it touched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.fiscal import utc_midnight
from basketry.operators.customers import STATUS_COLUMNS
from basketry.operators.reports import weekly_banner_sales
from basketry.operators.transactions import card_map
from basketry.params import RunParams
from basketry.plans.jobs import clean_chain_steps, window_costs
from basketry.sources.schemas import TXN_LINES
from basketry.sources.storage import replace_table, snapshot
from basketry.sources.tables import RetailTables

# A week closes this many days after its last day; later lines are late.
WEEK_CLOSE_DAYS = 8


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw sales lines landing in ``landing_dir`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(TXN_LINES).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def clean_line_stream(
    lines: DataFrame,
    tables: RetailTables,
    params: RunParams,
    ad_calendar: DataFrame,
    hierarchy: DataFrame,
    carry: tuple[str, ...] = (),
    lookups: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """The cleaning chain over a stream of raw lines; lines outside the window are dropped on arrival.

    ``lookups`` is :func:`stored_lookups`' output. Without it, every
    micro-batch works out the card map and the costs again.
    """
    streamed = RetailTables(**{**tables.__dict__, "txn_lines": lines})
    return clean_chain_steps(streamed, params, ad_calendar, hierarchy, carry=carry, **(lookups or {}))["with_margin"]


def stored_lookups(
    tables: RetailTables, params: RunParams, ad_calendar: DataFrame, snapshot_dir: str
) -> dict[str, DataFrame]:
    """The card map and the deduplicated costs, stored once before a stream starts."""
    return {
        "cards": snapshot(card_map(tables.card_links), "card_map", snapshot_dir),
        "costs": snapshot(window_costs(tables.cost_weeks, ad_calendar, params), "window_costs", snapshot_dir),
    }


def start_clean_lines(
    clean: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append clean lines to the table at ``sink_dir``, partitioned by sale day, exactly once.

    Each batch gathers the lines of a day first, so it adds one file a day and not one for each task.
    """
    writer = (
        clean.repartition("CALENDAR_DT")
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("CALENDAR_DT")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=available_now)
    return writer.start(sink_dir)


def read_sink(spark: SparkSession, sink_dir: str, schema) -> DataFrame:
    """Committed rows of a streaming file sink, in ``schema``'s column order."""
    return spark.read.schema(schema).parquet(sink_dir).select(*schema.fieldNames())


# ---------------------------------------------------------------- keyed upserts


def _write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch={batch_id}"))


def latest_by_key(spark: SparkSession, table_dir: str, keys: list[str], schema) -> DataFrame:
    """Current rows of an upsert log: each key's row from the latest batch that wrote it."""
    log = spark.read.parquet(table_dir)
    # Batch ids compare as numbers even where partition types are not inferred.
    order = F.col("batch").cast("bigint")
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in schema.fieldNames() if c not in keys]), order).alias("_row"))
    return latest.select(*keys, "_row.*").select(*schema.fieldNames())


def compact(spark: SparkSession, table_dir: str, keys: list[str], schema) -> None:
    """Rewrite an upsert log as one folder with each key's current row, while no stream writes it.

    The new folder sorts before all batches, so later ones, and a last one
    that is run again, still take precedence.
    """
    current = latest_by_key(spark, table_dir, keys, schema).withColumn("batch", F.lit(-1))
    replace_table(current, table_dir, partition_by=["batch"], cluster=False)


def start_upserts(updates: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Stream a keyed aggregate in update mode into an upsert log at ``table_dir``."""
    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: _write_batch(df, table_dir, batch_id))
        .trigger(availableNow=True)
        .start()
    )


def new_customer_updates(clean: DataFrame) -> DataFrame:
    """Per customer: first sale day, first arrival and clean line count (a stateful aggregate)."""
    return clean.groupBy("CUSTOMER_CARD_ID").agg(
        F.min("CALENDAR_DT").alias("FIRST_SALE_DT"),
        F.min("LOAD_TS").alias("FIRST_LOAD_TS"),
        F.count("*").alias("LINES"),
    )


def customer_status_updates(clean: DataFrame, params: RunParams) -> DataFrame:
    """Per customer: the monotone aggregates behind the status, kept current as lines arrive."""
    positive = F.col("SELLING_RETAIL_AMT") > 0
    in_scope = positive & F.col("CALENDAR_DT").between(F.lit(params.weeks_back(params.in_scope_weeks)), F.lit(params.as_of))
    active = positive & F.col("CALENDAR_DT").between(F.lit(params.weeks_back(params.active_weeks)), F.lit(params.as_of))
    return clean.groupBy("CUSTOMER_CARD_ID").agg(
        F.max(in_scope.cast("int")).alias("_in_scope"),
        F.min("CALENDAR_DT").alias("_first"),
        F.max(active.cast("int")).alias("_active"),
    )


def status_from_updates(current: DataFrame, params: RunParams) -> DataFrame:
    """The status table from the current per-customer aggregates."""
    return current.where(F.col("_in_scope") == 1).select(
        "CUSTOMER_CARD_ID",
        F.lit(1).alias("IN_SCOPE"),
        (F.col("_first") >= F.lit(params.weeks_back(params.new_weeks))).cast("int").alias("IS_NEW"),
        F.col("_active").cast("int").alias("IS_ACTIVE"),
    ).select(*STATUS_COLUMNS)


# ---------------------------------------------------------------- weekly banner sales


def week_close(ad_calendar: DataFrame) -> DataFrame:
    """Each ad week's closing instant: midnight UTC starting its last day plus the close days."""
    return ad_calendar.groupBy("YEAR_WK").agg(F.max("CALENDAR_DT").alias("_week_end")).select(
        "YEAR_WK", utc_midnight("_week_end", WEEK_CLOSE_DAYS).alias("_closes_at")
    )


def process_weekly_batch(
    batch: DataFrame, batch_id: int, closes: DataFrame, on_time_dir: str, late_dir: str, result_dir: str
) -> None:
    """One micro-batch: split on-time and late lines, then recompute the weeks it touched.

    On-time lines are stored by week and batch, so recomputing a touched
    week reads only that week's folders, and a rerun of the same batch
    overwrites exactly the folders it wrote before (idempotent).
    """
    spark = batch.sparkSession
    cols = list(batch.columns)
    tagged = batch.join(F.broadcast(closes), "YEAR_WK", "left").withColumn(
        "_on_time", F.coalesce(F.col("LOAD_TS") < F.col("_closes_at"), F.lit(False))
    )
    tagged = tagged.persist()
    try:
        tagged.where(~F.col("_on_time")).select(*cols, F.col("_closes_at").alias("WEEK_CLOSE_TS")).write.mode("overwrite").parquet(
            os.path.join(late_dir, f"batch={batch_id}")
        )
        on_time = tagged.where(F.col("_on_time")).select(*cols).withColumn("batch", F.lit(batch_id))
        (
            on_time.repartition("YEAR_WK")  # one file a week, not one for each task
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("YEAR_WK", "batch")
            .parquet(on_time_dir)
        )
        # One row per touched ad week, so the list is small whatever the batch size.
        weeks = [r.YEAR_WK for r in on_time.select("YEAR_WK").distinct().collect()]
    finally:
        tagged.unpersist()
    if not weeks:
        return
    stored_schema = batch.select(*cols).schema
    stored = (
        spark.read.schema(stored_schema)
        .option("basePath", on_time_dir)
        .parquet(*[os.path.join(on_time_dir, f"YEAR_WK={w}") for w in weeks])
    )
    (
        weekly_banner_sales(stored)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("YEAR_WK")
        .parquet(result_dir)
    )


def start_weekly_banner_sales(
    clean_with_load_ts: DataFrame, ad_calendar: DataFrame, out_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Maintain weekly banner sales from a clean-line stream that carries ``LOAD_TS``.

    Writes ``on_time``, ``late`` and ``weekly`` tables under ``out_dir``.
    """
    closes = week_close(ad_calendar)
    on_time_dir, late_dir, result_dir = (os.path.join(out_dir, n) for n in ("on_time", "late", "weekly"))
    return (
        clean_with_load_ts.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(
            lambda df, batch_id: process_weekly_batch(df, batch_id, closes, on_time_dir, late_dir, result_dir)
        )
        .trigger(availableNow=True)
        .start()
    )


WEEKLY_SCHEMA = (
    "YEAR_WK string, NATIONAL_BANNER_DESC string, LINES bigint, BASKETS bigint, CUSTOMERS bigint, "
    "SALES decimal(28,2), MARGIN decimal(33,4)"
)


def read_weekly_banner_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained weekly table (week keys stay text, not inferred numbers)."""
    schema = spark.createDataFrame([], WEEKLY_SCHEMA).schema
    return spark.read.schema(schema).parquet(os.path.join(out_dir, "weekly")).select(*schema.fieldNames())


def on_time_lines(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """Stored on-time lines (week keys stay text)."""
    return spark.read.schema(schema).parquet(os.path.join(out_dir, "on_time")).select(*schema.fieldNames())


def late_lines(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """Lines set aside because they landed after their week closed, with that moment as ``WEEK_CLOSE_TS``."""
    columns = [*schema.fieldNames(), "WEEK_CLOSE_TS"]
    with_close = T.StructType([*schema.fields, T.StructField("WEEK_CLOSE_TS", T.TimestampType())])
    return spark.read.schema(with_close).parquet(os.path.join(out_dir, "late")).select(*columns)
