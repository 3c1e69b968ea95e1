"""Line-first cleaning of web text.

Every line of a document is judged on its own: it must end like a sentence,
must not be a navigation bar or a table row, must not be mostly symbols and
must not be a stock phrase. Failing lines are removed; a document that loses
too large a share of its text, or that fails the basic counts (too short,
too repetitive), is rejected as a whole. Everything is one pass over the rows
with built-in column functions: no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import SPACE, WORD, lines_of, once, words_of

# Stock phrases of web pages, matched anywhere in a lower-cased line of at most `boilerplate_chars` characters.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "read more",
    "released under",
    "share this",
    "sign up for our newsletter",
    "subscribe to",
    "terms of use",
    "use cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds; the defaults suit prose from web pages."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 30
    max_mark_percent: int = 5
    boilerplate_chars: int = 120


def count_repeated_words(df: DataFrame, words: str, out: str, width: int = 3) -> DataFrame:
    """Adds ``out``: how many words lie in windows of ``width`` words that occur twice or more in the row's array.

    Windows are compared by 64-bit hash. Sorting ``hash prefix | position``
    as plain numbers brings equal windows together cheaply; only positions
    whose prefix repeats are compared by their full hash, so the work stays
    in proportion to ``n log n`` for texts of any length.
    """
    bits = 31  # enough for any position in one string

    def prefix(x: Column) -> Column:
        return F.shiftright(x, bits)

    def repeats(array: Column, key) -> Column:
        return F.filter(
            array,
            lambda x, i: F.coalesce(key(x) == key(F.get(array, i + 1)), F.lit(False))
            | F.coalesce(key(x) == key(F.get(array, i - 1)), F.lit(False)),
        )

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda s, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - s, F.lit(width)))
        )
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    hashes, packed = f"{out}_hashes", f"{out}_packed"
    each = f"{out}_each"
    window_hash = F.col(each)
    for k in range(1, width):  # joined with the word k places on; windows that run off the end drop out
        n = F.greatest(F.size(words) - k, F.lit(0))
        window_hash = F.zip_with(
            F.slice(window_hash, 1, n), F.slice(each, k + 1, n), lambda a, b: F.xxhash64(a, b)
        )
    by_hash = F.transform(
        repeats(F.col(packed), prefix),
        lambda x: once(
            x.bitwiseAND(F.lit((1 << bits) - 1)).cast("int"),
            lambda at: F.struct(F.get(F.col(hashes), at).alias("hash"), at.alias("at")),
        ),
    )
    repeated = once(
        F.sort_array(by_hash), lambda e: F.transform(repeats(e, lambda x: x["hash"]), lambda x: x["at"])
    )
    return (
        df.withColumn(each, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(hashes, window_hash)
        .withColumn(
            packed,
            F.sort_array(
                F.transform(hashes, lambda h, i: F.shiftleft(prefix(h), bits).bitwiseOR(i.cast("bigint")))
            ),
        )
        .withColumn(out, once(F.sort_array(repeated), covered))
        .drop(each, hashes, packed)
    )


def _line_passes(line: Column, rules: LineRules) -> Column:
    # Separators of menus and tables, strings of symbols and repeated exclamation marks.
    marks = F.regexp_count(line, F.lit(r"[#*$%&|<>»•·]|[!?]{2}"))
    return (
        line.rlike(r"""[.!?…。]["'”’»)\]]*""" + SPACE + r"*$")
        & (marks * 100 <= F.length(line) * rules.max_mark_percent)
        & ((F.length(line) > rules.boilerplate_chars) | ~F.lower(line).rlike("|".join(BOILERPLATE)))
    )


def judge_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``documents`` with a ``quality`` struct beside their own columns.

    Reads only the column ``text``; every other column passes through, and an
    existing column named ``quality`` is replaced. Fields of ``quality``:

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: counts over the whole text
    * ``base_failed``: too few words, or too many of them in repeated three-word windows
    * ``clean_text``: the lines that pass, with blank lines as they were; null for a null text
    * ``lost_chars``: length of the removed lines
    * ``kept``: false if ``base_failed`` or if the removed lines held too much of the text

    A null or empty text has no words and is rejected; repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spoken = F.filter("_q_lines", lambda line: line.rlike(WORD))
    passing = F.filter("_q_lines", lambda line: ~line.rlike(WORD) | _line_passes(line, rules))
    # Plain columns until the end: Spark would compute a struct's field anew at each place that reads it.
    counts = {
        "n_words": F.size("_q_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_q_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": once(spoken, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("bigint"),
        "clean_text": F.when(F.col("text").isNotNull(), F.array_join(passing, "\n")),
    }
    verdicts = {
        "base_failed": (F.col("_q_n_words") < rules.min_words)
        | (F.col("_q_n_repeat_words") * 100 > F.col("_q_n_words") * rules.max_repeat_percent),
        "lost_chars": F.length(text).cast("bigint") - F.length(F.coalesce("_q_clean_text", F.lit(""))),
    }
    accepted = ~F.col("_q_base_failed") & (
        F.col("_q_lost_chars") * 100 <= F.length(text) * rules.max_lost_percent
    )
    split = documents.withColumns({"_q_words": words_of(F.col("text")), "_q_lines": lines_of(F.col("text"))})
    judged = (
        count_repeated_words(split, "_q_words", "_q_n_repeat_words")
        .withColumns({f"_q_{name}": value for name, value in counts.items()})
        .withColumns({f"_q_{name}": value for name, value in verdicts.items()})
    )
    fields = [F.col(f"_q_{name}").alias(name) for name in ("n_repeat_words", *counts, *verdicts)]
    helpers = [c for c in judged.columns if c.startswith("_q_")]
    # Through explode, a later filter on the verdict stays above these columns; pushed below them, it
    # would put their expressions inside one another and compute whole arrays again for each element.
    verdict = F.explode(F.array(F.struct(*fields, accepted.alias("kept"))))
    return judged.withColumn("quality", verdict).drop(*helpers)


def clean_documents(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Accepted documents with their failing lines removed and ``n_chars`` counted anew, in the input's columns."""
    judged = judge_lines(documents, rules).where("quality.kept")
    replaced = {"text": F.col("quality.clean_text")}
    if "n_chars" in documents.columns:
        replaced["n_chars"] = F.length("quality.clean_text").cast(documents.schema["n_chars"].dataType)
    return judged.withColumns(replaced).select(*[f"`{c}`" for c in documents.columns])
