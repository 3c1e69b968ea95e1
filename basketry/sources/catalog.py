"""Tables published under a name in Spark's catalog, one folder per version.

Every version is written to its own folder and registered as a table
``<name>_version_<number>``. Then the name is pointed at the new folder, a
single change in the catalog. Readers get one complete version at every
moment, whether they ask for the name or read the location that the catalog
states, and running reads keep the version they began with. Nothing is
renamed, so this suits object stores, too. With a persistent catalog (a Hive
metastore) all sessions share the names.

Rows are bucketed by a column: aggregates and joins on it need no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from basketry.sources.storage import _delete_own, unique_suffix


def versions(spark: SparkSession, name: str) -> list[str]:
    """Names of the registered versions of table ``name``, oldest first."""
    database, _, table = name.rpartition(".")
    listed = spark.catalog.listTables(database or None, f"{table}_version_*")
    numbers = [re.fullmatch(rf"{re.escape(table)}_version_(\d+)", t.name, re.IGNORECASE) for t in listed]
    return [f"{name}_version_{n}" for n in sorted(int(m[1]) for m in numbers if m)]


def location(spark: SparkSession, name: str) -> str:
    """The folder that the catalog states for table ``name``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def point_to(spark: SparkSession, name: str, version: str) -> None:
    """Make ``version``, one of :func:`versions`, what readers of ``name`` get; also restores earlier ones."""
    folder = location(spark, version)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} LIKE {version} LOCATION '{folder}'")
    elif spark.table(name).schema != spark.table(version).schema:
        raise ValueError(f"{version} has other columns than {name}")
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")


def publish(df: DataFrame, name: str, root: str, bucket_by: str, buckets: int = 64) -> DataFrame:
    """Replace table ``name`` with ``df`` at once and return it, read by name.

    The new version lies in a fresh folder under ``root``. If publishing
    fails, its folder and registration are removed and readers keep the
    version they had. All versions of a table need the same ``buckets``.
    """
    spark = df.sparkSession
    earlier = versions(spark, name)
    number = int(earlier[-1].rsplit("_", 1)[1]) + 1 if earlier else 1
    version, folder = f"{name}_version_{number}", f"{root.rstrip('/')}/version-{number}-{unique_suffix()}"
    try:
        (
            # Each task writes few buckets; adaptive execution splits a bucket that one hot key fills.
            df.hint("rebalance", buckets, bucket_by)
            .write.bucketBy(buckets, bucket_by)
            .option("path", folder)
            .saveAsTable(version)
        )
        point_to(spark, name, version)
    except BaseException:
        spark.sql(f"DROP TABLE IF EXISTS {version}")
        _delete_own(spark, folder)
        raise
    return spark.table(name)
