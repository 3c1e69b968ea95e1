"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that ``after`` holds more often ('added') or less often ('removed') than ``before``.

    ``COPIES`` is the difference. Rows count +1 in one version and -1 in the
    other, so a single aggregate compares them, NULLs equal and repeats
    included.
    """
    signed = after.withColumn("_copies", F.lit(1)).unionByName(before.withColumn("_copies", F.lit(-1)))
    more = signed.groupBy(*after.columns).agg(F.sum("_copies").alias("_copies")).where(F.col("_copies") != 0)
    change = F.when(F.col("_copies") > 0, "added").otherwise("removed")
    return more.select(*after.columns, change.alias("CHANGE"), F.abs("_copies").alias("COPIES"))
