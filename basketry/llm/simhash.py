"""Near-duplicate documents by SimHash, found through the anchors of a covering code.

Each text gets a 64-bit fingerprint; texts whose fingerprints differ in at
most ``max_bits`` bits are linked, and linked texts form groups. Comparing all
fingerprints with each other is out of the question, so they meet at anchors:
the codewords of a covering code. The code is made of two perfect Golay codes
over 23 bits each; every 23-bit string lies within 3 bits of exactly one
codeword. A fingerprint has its home at its nearest anchor and is copied to
every anchor within the covering radius plus ``max_bits``. Whatever is close
to a fingerprint is therefore found at that fingerprint's home, and an
equality join on anchors, followed by the exact bit distance, loses nothing.
The 18 bits outside the code take part in the distance only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.staging import Staging
from basketry.operators.households import connected_components

BLOCK = 23
RADIUS = 3
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 divides x^23 - 1
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a whole text: each bit by majority over the XXH64 values of its word shingles."""
    words = (text or "").encode().translate(LOWER).split()  # bytes split at ASCII white space only
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - width + 1].tolist()
    ends = (ends[width - 1 :] - 1).tolist()
    hashed = xxhash.xxh64_intdigest
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        values = np.array([hashed(joined[a:b], 42) for a, b in zip(starts[part], ends[part])], dtype="<u8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """:func:`text_fingerprint` of each row, as a signed 64-bit number."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(
            np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64)
        )

    return simhash(text)


def _syndrome(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the code's generator; zero for codewords."""
    rest = values.copy()
    for bit in range(BLOCK - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@lru_cache(maxsize=4)
def _errors(max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit patterns that lead to a codeword within the radius plus ``max_bits``, grouped by syndrome.

    Returns the patterns sorted by syndrome, how far each exceeds the radius,
    and where each syndrome's patterns begin.
    """
    patterns, weights = [0], [0]
    for weight in range(1, RADIUS + max_bits + 1):
        chosen = [sum(1 << b for b in bits) for bits in combinations(range(BLOCK), weight)]
        patterns += chosen
        weights += [weight] * len(chosen)
    all_patterns = np.array(patterns, dtype=np.int64)
    syndromes = _syndrome(all_patterns)
    order = np.argsort(syndromes, kind="stable")
    begins = np.searchsorted(syndromes[order], np.arange(2**11 + 1))
    return all_patterns[order], np.maximum(np.array(weights)[order] - RADIUS, 0), begins


def _near_codewords(rows: np.ndarray, block: np.ndarray, max_bits: int):
    """Row number, codeword and bits beyond the radius, for each codeword near ``block`` at ``rows``."""
    patterns, beyond, begins = _errors(max_bits)
    syndromes = _syndrome(block)
    counts = begins[syndromes + 1] - begins[syndromes]
    at = np.repeat(begins[syndromes] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    at += np.arange(len(at))
    return np.repeat(rows, counts), np.repeat(block, counts) ^ patterns[at], beyond[at]


def anchors_near(fingerprints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, anchors and whether the anchor is the row's home, for every anchor within reach."""
    mask = (1 << BLOCK) - 1
    rows, first, spent = _near_codewords(np.arange(len(fingerprints)), fingerprints & mask, max_bits)
    second = (fingerprints >> BLOCK) & mask
    pairs, other, more = _near_codewords(np.arange(len(rows)), second[rows], max_bits)
    total = spent[pairs] + more
    near = total <= max_bits
    pairs = pairs[near]
    return rows[pairs], first[pairs] << BLOCK | other[near], total[near] == 0


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a < b`` of the distinct values of column ``fingerprint`` that differ in at most ``max_bits`` bits."""

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            for at in range(0, len(values), 4096):
                part = values[at : at + 4096]
                rows, anchors, home = anchors_near(part, max_bits)
                yield pd.DataFrame({"anchor": anchors, "fingerprint": part[rows], "home": home})

    copies = fingerprints.select("fingerprint").mapInPandas(
        replicate, "anchor bigint, fingerprint bigint, home boolean"
    )
    homes = copies.where("home").select("anchor", F.col("fingerprint").alias("a"))
    # Each fingerprint becomes dozens of copies, but Spark estimates them as small as the fingerprints. Without
    # the hint it would gather them all in the driver to broadcast them.
    visitors = copies.select("anchor", F.col("fingerprint").alias("b")).hint("merge")
    return (
        homes.join(visitors, "anchor")
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included. Texts without words have fingerprint zero and
    are linked like any other. Exact copies share a fingerprint and meet
    before the search, so a group of any size costs one fingerprint. Rows
    whose ``doc_id`` is null are grouped too, but name no group.
    """
    staging = Staging(documents.sparkSession, "simhash")
    marked = staging.store(
        documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "marked"
    )
    distinct = staging.store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = staging.store(fingerprint_links(distinct, max_bits), "links")
    labels = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    labels = labels.withColumnRenamed("node", "fingerprint")
    linked = distinct.join(labels, "fingerprint")
    smallest = linked.groupBy("label").agg(F.min("first_id").alias("component_id"))
    regrouped = linked.join(smallest, "label").select("fingerprint", "component_id")
    groups = distinct.join(regrouped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Documents with one of each near-duplicate group left, the one with the smallest ``doc_id``.

    Of several rows with that ``doc_id`` one stays. Documents without a ``doc_id`` stay.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    leaders = (
        groups.where("doc_id = component_id").groupBy("doc_id").agg((F.count("*") > 1).alias("_repeated"))
    )
    named = documents.where("doc_id is not null").join(leaders, "doc_id")
    columns = [f"`{c}`" for c in documents.columns]
    once = named.where("not _repeated").select(*columns)
    repeated = named.where("_repeated").dropDuplicates(["doc_id"]).select(*columns)
    return once.unionByName(repeated).unionByName(documents.where("doc_id is null"))
