"""Removal of repeated runs of lines with a suffix array over line ids.

Lines become ids and every document a sequence of ids. The suffixes of all
sequences are ordered by distributed prefix doubling: once suffixes are ranked
by their first ``n`` lines, the pair (rank here, rank ``n`` lines on) ranks
them by their first ``2n``. Suffixes of equal rank are neighbours in the
suffix array that share a prefix of that length, an interval of the longest
common prefix; its first member in document order is the original, the others
are later copies. Suffixes that share their prefix with no other drop out, so
each round works on the repeated rest only, and the rounds end by themselves.

All of it is joins, grouping and sorting of narrow rows. A line that fills a
third of the corpus is counted by partial aggregation before any shuffle, and
the joins that carry it are plain equality joins that adaptive execution splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.staging import Staging
from basketry.llm.words import WORD, lines_of, once, words_of

RUN_COLUMNS = ["doc_id", "first_line", "last_line", "copy_of"]


def _spoken_lines(text: Column) -> Column:
    return F.filter(lines_of(text), lambda line: line.rlike(WORD))


def _ranked(groups: DataFrame, keys: list[str]) -> DataFrame:
    """``groups`` in the order of ``keys``, numbered in that order without gathering them in one task."""
    return groups.orderBy(*keys).withColumn("new_rank", F.monotonically_increasing_id())


def _shortest_stretches(suffixes: DataFrame, min_words: int) -> DataFrame:
    """The shortest stretches of ``min_words`` words from each line on and up to each line: ``at`` and ``lines``.

    Every line of a repeated run with enough words lies in one of them that
    is inside the run.
    """
    near = Window.partitionBy("doc_id").orderBy("at")

    def reaches(first, last) -> Column:
        # Every line has a word, so no stretch needs more than `min_words` lines.
        sizes = range(1, min_words + 1)
        return F.coalesce(*[F.when(F.sum("words").over(near.rangeBetween(first(n), last(n))) >= min_words, n) for n in sizes])

    both = suffixes.select(
        "doc_id",
        "at",
        reaches(lambda n: 0, lambda n: n - 1).alias("onward"),
        reaches(lambda n: 1 - n, lambda n: 0).alias("back"),
    )
    ends = F.array(
        F.struct("at", F.col("onward").alias("lines")),
        F.struct((F.col("at") - F.col("back") + 1).alias("at"), F.col("back").alias("lines")),
    )
    return both.select("doc_id", F.inline(ends)).where("lines is not null").distinct()


def _later(stretches: DataFrame, same: list[str], lines: Column) -> DataFrame:
    """Those of the ``stretches`` that are not the first with their values of ``same``, as runs of ``lines`` lines."""
    originals = stretches.groupBy(*same).agg(F.min(F.struct("doc_id", "at")).alias("first"))
    return (
        stretches.join(originals, same)
        .where(F.struct("doc_id", "at") > F.col("first"))
        .select(
            "doc_id",
            F.col("at").alias("first_line"),
            (F.col("at") + lines - 1).alias("last_line"),
            F.col("first.doc_id").alias("copy_of"),
        )
    )


def repeated_runs(documents: DataFrame, min_words: int = 5) -> DataFrame:
    """Later copies of repeated line runs: ``doc_id``, ``first_line``, ``last_line``, ``copy_of``.

    Lines are counted from 0 among the document's lines that hold a word. A
    stretch of lines of any length counts if it occurs earlier (by ``doc_id``,
    then line) and has at least ``min_words`` words; overlapping stretches
    are merged, so the rows of a document are its maximal runs. ``copy_of``
    is the document where the run's longest stretch occurs first. Documents without ``doc_id`` or text have no runs.
    Repeated rows of one document count as one document.
    """
    staging = Staging(documents.sparkSession, "line-runs")
    lines = (
        documents.where("doc_id is not null and text is not null")
        .select("doc_id", F.posexplode(_spoken_lines(F.col("text"))).alias("at", "line"))
        .select(
            "doc_id",
            "at",
            # Two hashes with different seeds make a 128-bit id.
            F.xxhash64("line").alias("id"),
            F.xxhash64(F.lit(1), "line").alias("id_2"),
            F.size(words_of(F.col("line"))).alias("words"),
        )
    )
    lines = staging.store(lines, "lines")
    shared = lines.groupBy("id", "id_2").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    suffixes = lines.join(_ranked(shared, ["id", "id_2"]), ["id", "id_2"]).select(
        "doc_id", "at", "words", F.col("new_rank").alias("rank")
    )
    suffixes = staging.store(suffixes, "suffixes")
    shortest = staging.store(_shortest_stretches(suffixes, min_words), "shortest")
    copies, length = [], 1
    while not suffixes.isEmpty():
        copies.append(staging.store(_later(suffixes.where(F.col("words") >= min_words), ["rank"], F.lit(length)), "copies"))
        if 1 < length < min_words:
            # A stretch between this length and the next is known by its first and its last lines of this length.
            between = shortest.where((F.col("lines") > length) & (F.col("lines") < 2 * length))
            between = between.withColumn("end_at", F.col("at") + F.col("lines") - length)
            ends = suffixes.select("doc_id", F.col("at").alias("end_at"), F.col("rank").alias("end_rank"))
            between = between.join(suffixes.drop("words"), ["doc_id", "at"]).join(ends, ["doc_id", "end_at"])
            copies.append(staging.store(_later(between, ["lines", "rank", "end_rank"], F.col("lines")), "copies"))
        # The suffix that starts `length` lines further on in the same document, if it is repeated too.
        there = Window.partitionBy("doc_id").orderBy("at").rangeBetween(length, length)
        pairs = suffixes.select(
            "doc_id",
            "at",
            "rank",
            F.max("rank").over(there).alias("next_rank"),
            (F.col("words") + F.max("words").over(there)).alias("words"),
        ).where("next_rank is not null")
        pairs = staging.store(pairs, "pairs")
        shared = pairs.groupBy("rank", "next_rank").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        suffixes = pairs.join(_ranked(shared, ["rank", "next_rank"]), ["rank", "next_rank"]).select(
            "doc_id", "at", "words", F.col("new_rank").alias("rank")
        )
        suffixes = staging.store(suffixes, "suffixes")
        length *= 2
    if not copies:
        return documents.sparkSession.createDataFrame([], _run_schema(documents))
    return _merged(reduce(DataFrame.unionByName, copies))


def _run_schema(documents: DataFrame) -> str:
    kind = documents.schema["doc_id"].dataType.simpleString()
    return f"doc_id {kind}, first_line int, last_line int, copy_of {kind}"


def _merged(stretches: DataFrame) -> DataFrame:
    """Overlapping stretches of each document as one row."""
    in_order = Window.partitionBy("doc_id").orderBy("first_line", "last_line")
    reached = F.max("last_line").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        stretches.withColumn("starts", F.coalesce(F.col("first_line") > reached, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "run")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
            F.max_by("copy_of", F.col("last_line") - F.col("first_line")).alias("copy_of"),
        )
        .select(*RUN_COLUMNS)
    )


def without_repeated_lines(documents: DataFrame, min_words: int = 5) -> DataFrame:
    """``documents`` with the later copies of repeated line runs cut out of ``text``.

    Adds ``removed_lines`` (int, replacing a column of that name; blank lines
    don't count). Blank lines stay, except inside a run. A text without repeated runs, and a null text, stays as it is.
    """
    runs = (
        repeated_runs(documents, min_words)
        .groupBy(F.col("doc_id").alias("_run_doc"))
        .agg(F.collect_list(F.struct("first_line", "last_line")).alias("_runs"))
    )
    joined = documents.join(runs, documents["doc_id"] == runs["_run_doc"], "left").drop("_run_doc")

    def numbered(line: Column, i: Column) -> Column:
        return F.struct(line.alias("line"), i.alias("at"))

    def without_runs(lines: Column) -> Column:
        """The lines outside the runs; a run covers the blank lines inside it."""
        spoken = F.filter(F.transform(lines, numbered), lambda x: x["line"].rlike(WORD))

        def cut(at: Column) -> Column:
            covered = F.transform(
                "_runs",
                lambda r: F.struct(
                    F.get(at, r["first_line"])["at"].alias("first"), F.get(at, r["last_line"])["at"].alias("last")
                ),
            )

            def outside(runs: Column) -> Column:
                return F.filter(lines, lambda _, i: ~F.exists(runs, lambda r: i.between(r["first"], r["last"])))

            return once(covered, outside)

        return once(spoken, cut)

    removed = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["last_line"] - r["first_line"] + 1)
    remaining = F.array_join(once(lines_of(F.col("text")), without_runs), "\n")
    return joined.withColumns(
        {
            "text": F.when(F.col("_runs").isNull(), F.col("text")).otherwise(remaining),
            "removed_lines": F.when(F.col("_runs").isNull(), F.lit(0)).otherwise(removed),
        }
    ).drop("_runs")


def deduplicated_documents(documents: DataFrame, min_words: int = 5) -> DataFrame:
    """Documents without repeated runs, in the input's columns, with ``n_chars`` counted anew.

    A document that consisted of copied lines only is gone; one that was empty before stays.
    """
    cut = without_repeated_lines(documents, min_words).where((F.col("removed_lines") == 0) | F.col("text").rlike(WORD))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        cut = cut.withColumn(
            "n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars"))
        )
    return cut.select(*[f"`{c}`" for c in documents.columns])
