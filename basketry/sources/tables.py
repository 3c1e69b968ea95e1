"""Scans of the raw input tables.

``read_table`` opens one stored table and holds it to its declared schema;
``load_tables`` opens all eight inputs of the preprocessing jobs from one
folder. Reads are lazy: filters and projections applied later are pushed
into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources.schemas import RAW_SCHEMAS, TXN_LINES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, where: str = "") -> None:
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {stored[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    region: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a stored table and hold it to ``schema``.

    Columns come back in declared order with declared types; a missing or
    mistyped column raises :class:`SchemaMismatch`. With ``region`` only the
    rows whose ``REGION_DESC`` equals it exactly are kept (the filter reaches
    the Parquet scan as a pushed predicate).
    """
    df = spark.read.format(fmt).load(path)
    if schema is not None:
        check_schema(df.schema, schema, path)
        df = df.select(*[f.name for f in schema.fields])
    if region is not None:
        df = df.where(F.col("REGION_DESC") == F.lit(region))
    return df


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_txn_lines(spark: SparkSession, path: str, region: str | None = None) -> DataFrame:
    """Raw sales lines of one region (all regions if ``region`` is None)."""
    return read_table(spark, path, TXN_LINES, region=region)


@dataclass(frozen=True)
class RetailTables:
    """The eight raw inputs of the preprocessing jobs, as lazy DataFrames."""

    txn_lines: DataFrame
    card_links: DataFrame
    calendar_days: DataFrame
    week_overrides: DataFrame
    outlets: DataFrame
    products: DataFrame
    price_families: DataFrame
    cost_weeks: DataFrame
    base_dir: str | None = None

    def txn_path(self) -> str | None:
        return table_path(self.base_dir, "txn_lines") if self.base_dir else None


def load_tables(spark: SparkSession, base_dir: str) -> RetailTables:
    """Open ``<base_dir>/<name>.parquet`` for each raw input with its declared schema."""
    frames = {
        name: read_table(spark, table_path(base_dir, name), schema)
        for name, schema in RAW_SCHEMAS.items()
    }
    return RetailTables(base_dir=base_dir, **frames)


_ABSENT_CONDITIONS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _condition(e: AnalysisException) -> str:
    getter = getattr(e, "getCondition", None) or getattr(e, "getErrorClass")
    return getter() or ""


def path_readable(spark: SparkSession, path: str) -> bool:
    """True if a table can be opened at ``path``.

    Parquet by default; a path ending in ``.csv`` is read as CSV with a header
    row. A missing path, or one with no files to infer a schema from, is
    reported as False; any other failure (a permission error, say) is raised.
    """
    try:
        if path.lower().endswith(".csv"):
            reader = spark.read.option("header", True).csv(path)
        else:
            reader = spark.read.parquet(path)
        return len(reader.schema.fields) > 0
    except AnalysisException as e:
        if _condition(e).startswith(_ABSENT_CONDITIONS):
            return False
        raise


def table_readable(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per path: ``PATH`` and ``READABLE``.

    Probing storage is metadata work done from the driver; the answer is a
    small DataFrame so it composes with the rest of a job.
    """
    rows = [(p, path_readable(spark, p)) for p in paths]
    return spark.createDataFrame(rows, "PATH string, READABLE boolean")
