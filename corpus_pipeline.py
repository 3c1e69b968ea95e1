"""From raw documents to token ids: clean, remove repeats and benchmark leaks, encode.

Each stage works on all that the stage before it kept. The result of a stage
is written as Parquet and read again, so a stage never runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import byte_bpe, line_rules, repeated_lines, simhash, template_leaks
from basketry.llm.staging import Staging


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops poor lines, and documents that are poor as a whole."""
    return line_rules.clean_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out runs of lines that an earlier document already has."""
    return repeated_lines.deduplicated_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    return template_leaks.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text."""
    return docs.select("doc_id", "lang", "source", byte_bpe.encode(docs["text"], byte_bpe.rank_file()).alias("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; the last stage's result."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staging.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
