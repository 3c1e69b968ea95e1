"""Bounded, repeatable samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``. A null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def sample_per_class(ids: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` rows of ``doc_id`` and ``label`` for each label, those with the smallest id hashes.

    Each task keeps its own best ``most`` before the shuffle, so a label that
    most documents share costs no more than a rare one.
    """
    by_hash = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return (
        ids.select("doc_id", label)
        .withColumn("_place", F.row_number().over(by_hash))
        .where(F.col("_place") <= most)
        .drop("_place")
    )
