"""One function of (spark, folder of Parquet tables) for each corpus operator, with production parameters."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    byte_bpe,
    chat,
    language_id,
    line_rules,
    link_trust,
    manifest,
    piece_encoding,
    repeated_lines,
    simhash,
    template_leaks,
    toxicity,
    whitening,
)
from basketry.llm.samples import fold

URL_RULES = (
    link_trust.Rule("block", "net/"),
    link_trust.Rule("allow", "example.net/en/"),
    link_trust.Rule("block", "example.com/de/"),
    link_trust.Rule("allow", "org/fr/"),
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it that was found."""
    return template_leaks.leaked_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, basic verdict and final verdict of the line rules for every document."""
    judged = line_rules.judge_lines(_table(spark, sf_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[f"quality.{c}" for c in counts], "quality.lost_chars")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    digests = byte_bpe.digests(F.col("text"), byte_bpe.rank_file())
    return _table(spark, sf_dir, "documents").select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with later copies of repeated line runs cut out, and how many lines went."""
    cut = repeated_lines.without_repeated_lines(_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "removed_lines", "text")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    return link_trust.judge_pages(_table(spark, sf_dir, "pages"), URL_RULES)


def conversation_summaries(turns: DataFrame) -> DataFrame:
    """Counts and digests of every conversation, read back from its formatted text."""
    return chat.summarise(chat.format_turns(turns))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; labels of every fifth document are held out."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = _table(spark, sf_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.fit(documents, labels)
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; every third document is held out of the model."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language_id.fit(documents.where(~held_out))
    found = documents.select(
        "doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model, spark).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def whitened_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 32 whitened components of every usable embedding, one row for each."""
    return whitening.whitened(_table(spark, sf_dir, "embeddings"), "vec_id", "embedding", components=32)


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece count and digests of the ids and of the decoded text for every document."""
    digests = piece_encoding.digests(F.col("text"), piece_encoding.model_file())
    return _table(spark, sf_dir, "documents").select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in the dataset's manifest, with a check that catches altered texts.

    Every fifth document is presented with its capital letters A to Z lowered.
    """
    documents = _table(spark, sf_dir, "documents")

    def leaf(text: Column) -> Column:
        return manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    presented = F.when(fold(F.col("doc_id"), 5) == 0, lowered).otherwise(F.col("text"))
    leaves = documents.select("doc_id", "source", leaf(F.col("text")).alias("digest"), leaf(presented).alias("presented"))
    return manifest.prove(manifest.build(leaves))
