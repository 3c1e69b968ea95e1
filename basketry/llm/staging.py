"""Intermediate tables of multi-step jobs, stored where every executor can read them.

A job that loops or reads a result twice writes it once to the session's
shared folder (``spark.checkpoint.dir``) and continues from the files, so a
lost executor repeats one step and not the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.sources.storage import read_back, unique_suffix, work_dir


class Staging:
    """A fresh folder for one run's intermediate tables."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{work_dir(spark)}/{job}-{unique_suffix()}"
        self._written: list[str] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the stored copy. Empty tables are fine."""
        path = f"{self.root}/{name}-{len(self._written)}"
        df.write.parquet(path)
        self._written.append(path)
        return read_back(self.spark, path, df.schema)

    def drop_before(self, keep: int) -> None:
        """Delete this run's tables except the ``keep`` written last; nothing may still read them."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for i, path in enumerate(self._written[: len(self._written) - keep]):
            if path:
                target = hadoop.Path(path)
                target.getFileSystem(conf).delete(target, True)
                self._written[i] = ""
