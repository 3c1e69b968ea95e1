"""Benchmark items hidden in documents, also with other numbers, names or units.

Every text is rewritten as a template: numbers, units and names become typed
placeholders. Windows of template words are matched by hash, which finds an
item again after its values were exchanged. For each match the exchanged
values are compared: a re-parameterised question replaces a value by the same
other value everywhere, a chance match does not. Items too short or too poor in
plain words for a template are looked for as they are written.

The documents are read once. Their windows first pass a bit table of fixed
size that holds the benchmark's window hashes; what passes is joined with the
benchmark's windows by hash. The table is the only thing broadcast and never
grows; a benchmark of any size gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.staging import Staging
from basketry.llm.words import once

# Written-out units; a number with one of them attached is a number and a unit.
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr hours minutes seconds days weeks months years "
    "km/h mph hz khz mhz ghz w kw mw v a c f k b kb mb gb tb percent dollars euros usd eur gbp".split()
)
NUMBER = regex.compile(r"([-+$€£]?)\d[\d.,:/]*(\D*)")
EDGES = regex.compile(r"^[^\p{L}\p{N}$€£+-]+|[^\p{L}\p{N}%]+$")
SENTENCE_END = (".", "!", "?", ":")

TABLE_BITS = 25
SLOT, CAPITAL, ENDS, SIGN = 1, 2, 4, 8
MAX_KNOWN_WORDS = 1 << 20
WORDS_AT_ONCE = 1 << 17

NAME_CODE = np.uint64(xxhash.xxh64_intdigest(b"name"))
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(dict):
    """Numbers of written words, with what each means in a template, worked out once per word."""

    def __init__(self):
        super().__init__()
        self.codes, self.flags, self.written = np.zeros(1024, np.uint64), np.zeros(1024, np.uint8), np.zeros(1024, np.uint64)

    def __missing__(self, word: str) -> int:
        core = EDGES.sub("", word)
        number = NUMBER.fullmatch(core)
        lower = core.lower()
        written = xxhash.xxh64_intdigest(lower.encode())
        flags = 0
        if number and (not number[2] or number[2] == "%" or number[2].lower() in UNITS):
            flags, lower = SLOT, "<number with unit>" if number[1] or number[2] else "<number>"
        elif lower in UNITS and len(lower) > 1:
            flags, lower = SLOT, "<unit>"
        elif core[:1].isupper() and core[1:].islower():
            flags = CAPITAL
        elif not core:
            flags = SIGN
        if word.rstrip("\"')”’»").endswith(SENTENCE_END):
            flags |= ENDS
        number = len(self)
        if number == len(self.codes):
            self.codes, self.flags = np.resize(self.codes, 2 * number), np.resize(self.flags, 2 * number)
            self.written = np.resize(self.written, 2 * number)
        code = xxhash.xxh64_intdigest(lower.encode()) if flags & SLOT else written
        self.codes[number], self.flags[number], self.written[number] = code, flags, written
        self[word] = number
        return number


def template_windows(texts: list[list[str]], known: Vocabulary, width: int, min_literals: int):
    """Windows of ``width`` template words in several texts given as words.

    Returns the hash and place of each window, places counted over all texts,
    and which places are slots. A capitalised word inside a sentence is a
    name. Windows with fewer than ``min_literals`` other words, signs such as
    ``+`` not counted, say too little and are left out.
    """
    sizes = np.array([len(words) for words in texts])
    total = int(sizes.sum())
    n = total - width + 1
    if n < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool)
    numbers = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, total)
    codes, flags = known.codes[numbers], known.flags[numbers]
    opens = np.concatenate(([True], flags[:-1] & ENDS > 0))
    ends = np.cumsum(sizes)
    opens[ends[:-1][ends[:-1] < total]] = True
    names = (flags & CAPITAL > 0) & ~opens
    codes[names] = NAME_CODE
    slots = (flags & SLOT > 0) | names
    plain = ~slots & (flags & SIGN == 0)
    hashes, literals = np.zeros(n, np.uint64), np.zeros(n, np.int8)
    for k in range(width):
        hashes = hashes * FACTOR + codes[k : k + n]
        hashes ^= hashes >> np.uint64(29)
        literals += plain[k : k + n]
    inside = np.arange(width, total + 1) <= np.repeat(ends, sizes)[:n]
    places = np.flatnonzero(inside & (literals >= min_literals))
    return hashes[places], places, slots


def written_windows(texts: list[list[str]], known: Vocabulary, size: int):
    """Hash and place of each ``size`` words as they are written, but for case and punctuation."""
    sizes = np.array([len(words) for words in texts])
    total = int(sizes.sum())
    n = max(0, total - size + 1)
    numbers = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, total)
    codes, hashes = known.written[numbers], np.full(n, size, np.uint64)  # sizes never share a hash
    for k in range(size):
        hashes = hashes * FACTOR + codes[k : k + n]
        hashes ^= hashes >> np.uint64(29)
    places = np.flatnonzero(np.arange(size, size + n) <= np.repeat(np.cumsum(sizes), sizes)[:n])
    return hashes[places], places


def _windows(texts: DataFrame, key: str, width: int, min_literals: int, table=None, written=()) -> DataFrame:
    """Windows of column ``text``: key, ``at``, ``window``, the words in its slots and ``written``.

    ``written`` is 0 for template windows and the number of words for windows
    taken as written. Without a ``table`` texts without any template window
    have the latter kind, else all texts have it in the sizes of ``written``.
    """

    def rows(owners: list, split: list[list[str]], known: Vocabulary, bits) -> pd.DataFrame:
        hashes, places, slots = template_windows(split, known, width, min_literals)
        starts = np.concatenate(([0], np.cumsum([len(words) for words in split])))
        parts = [(hashes, places, 0)]
        if bits is None:
            poor = np.setdiff1d(np.arange(len(split)), np.searchsorted(starts, places, "right") - 1)
            for i in poor.tolist():
                size = min(width, len(split[i]))
                if size > 1:
                    own, at = written_windows([split[i]], known, size)
                    parts.append((own, at + starts[i], size))
        else:
            parts += [(*written_windows(split, known, size), size) for size in written]
        found = []
        for hashes, places, size in parts:
            if bits is not None:
                bit = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                passed = (bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
                hashes, places = hashes[passed], places[passed]
            text = np.searchsorted(starts, places, "right") - 1
            for window, place, i in zip(hashes.view(np.int64).tolist(), places.tolist(), text.tolist()):
                at = place - int(starts[i])
                values = [] if size else [EDGES.sub("", split[i][at + k]) for k in range(width) if slots[place + k]]
                found.append((owners[i], at, window, values, size))
        return pd.DataFrame(found, columns=["owner", "at", "window", "slots", "written"])

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Vocabulary()
        bits = None if table is None else np.frombuffer(table.value, np.uint8)
        for batch in batches:
            owners, split, size = [], [], 0
            for owner, text in zip(batch["owner"], batch["text"]):
                words = text.split()
                owners.append(owner)
                split.append(words)
                size += len(words)
                if size >= WORDS_AT_ONCE:
                    yield rows(owners, split, known, bits)
                    owners, split, size = [], [], 0
                    if len(known) > MAX_KNOWN_WORDS:
                        known = Vocabulary()
            if split:
                yield rows(owners, split, known, bits)

    kind = texts.schema[key].dataType.simpleString()
    return (
        texts.where(F.col(key).isNotNull() & F.col("text").isNotNull())
        .select(F.col(key).alias("owner"), "text")
        .mapInPandas(windows, f"owner {kind}, at int, window bigint, slots array<string>, written int")
    )


def _bit_table(windows: DataFrame):
    """Broadcast table of ``2 ** TABLE_BITS`` bits, set where a window hash begins with that number."""
    place = F.shiftrightunsigned("window", 64 - TABLE_BITS)
    words = (
        windows.select((place / 64).cast("bigint").alias("word"), (place % 64).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    )
    table = np.zeros(2**TABLE_BITS // 64, np.int64)
    filled = words.toPandas()  # at most 2 ** TABLE_BITS / 64 rows
    table[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    return windows.sparkSession.sparkContext.broadcast(table.tobytes())


def _usual_values(values: Column, all_values: Column) -> Column:
    """Of different ``values`` for one asked value the one that is most often among ``all_values``."""

    def counted(v: Column) -> Column:
        return F.struct(F.size(F.filter(all_values, lambda other: other == v)).alias("n"), v.alias("value"))

    def is_usual(v: Column, every: Column) -> Column:
        rivals = F.filter(every, lambda other: other["value"]["asked"] == v["value"]["asked"])
        return F.array_max(rivals) == v

    def usual(every: Column) -> Column:
        return F.transform(F.filter(every, lambda v: is_usual(v, every)), lambda v: v["value"])

    consistent = F.size(values) == F.size(F.array_distinct(values["asked"]))
    return F.when(consistent, values).otherwise(once(F.transform(values, counted), usual))


def leaked_items(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    min_share: float = 0.8,
    min_literals: int = 3,
    most_between: int = 20,
) -> DataFrame:
    """Which documents hold which benchmark items: ``doc_id``, ``item_id``, ``share``, ``exchanged``.

    ``share`` is the share of the item's template windows found with
    consistent values in the document's best copy of it, at least
    ``min_share``. A copy may have up to ``most_between`` words put in or left
    out at one place. A window is consistent if each of its values stands for
    the item's value as in most windows of the copy; ``exchanged`` tells
    whether some value in the consistent windows differs from the item's.
    Items without a window of ``min_literals`` plain words, such as "Define
    entropy.", are found as written only. Items of a single word are never
    found, nor are null texts and rows without an id. Repeated rows count
    once. Very long texts are taken whole, a stretch at a time.
    """
    staging = Staging(documents.sparkSession, "leaks")
    items = staging.store(_windows(benchmark, "item_id", width, min_literals), "items")
    table = _bit_table(items)
    written = [r.written for r in items.where("written > 0").select("written").distinct().collect()]  # at most width
    candidates = staging.store(_windows(documents, "doc_id", width, min_literals, table, written), "candidates")
    sizes = items.groupBy(F.col("owner").alias("item_id")).agg(F.count_distinct("at").alias("windows"))
    matches = candidates.select(F.col("owner").alias("doc_id"), "at", "window", "slots").join(
        items.select(
            F.col("owner").alias("item_id"), "window", F.col("at").alias("item_at"), F.col("slots").alias("asked")
        ),
        "window",
    )
    # Windows of one copy lie at nearly one distance from their places in the item.
    by_shift = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    apart = F.col("shift") - F.lag("shift").over(by_shift) > most_between
    copies = (
        matches.withColumn("shift", F.col("at") - F.col("item_at"))
        .withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("copy", F.sum("apart").over(by_shift))
        .groupBy("doc_id", "item_id", "copy")
        .agg(F.collect_set(F.struct("item_at", F.arrays_zip("asked", "slots").alias("values"))).alias("windows"))
        .withColumn("all_values", F.flatten("windows.values"))
        .withColumn("values", F.array_distinct("all_values"))
        .withColumn("values", _usual_values(F.col("values"), F.col("all_values")))
        .withColumn("windows", F.filter("windows", lambda w: F.size(F.array_except(w["values"], "values")) == 0))
        .select(
            "doc_id",
            "item_id",
            F.size(F.array_distinct("windows.item_at")).alias("n_found"),
            F.exists(F.flatten("windows.values"), lambda v: v["asked"] != v["slots"]).alias("exchanged"),
        )
    )
    return (
        copies.groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("n_found", (~F.col("exchanged")).alias("as_asked"))).alias("best"))
        .join(sizes, "item_id")
        .select("doc_id", "item_id", (F.col("best.n_found") / F.col("windows")).alias("share"), (~F.col("best.as_asked")).alias("exchanged"))
        .where(F.col("share") >= min_share)
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Documents that hold no benchmark item, in their own columns; options as for :func:`leaked_items`."""
    leaks = leaked_items(documents, benchmark, **options).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(*[f"`{c}`" for c in documents.columns])
