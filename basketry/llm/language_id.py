"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts, up to three bytes deep, predicts
the next byte. A byte never seen after the deepest context is coded by an
escape and the next shorter context, whose seen bytes are then excluded, so
the probabilities of each context sum to one. The language whose frozen
statistics give a text the shortest code is its language. All escapes are
worked out beforehand into one table of code lengths, and a text is scored
with array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.samples import sample_per_class

SYMBOLS = 64
CONTEXTS = SYMBOLS**3
LETTER = regex.compile(r"\p{L}")
BYTES_AT_ONCE = 1 << 20


def _byte_symbols() -> np.ndarray:
    """ASCII letters without case are 1 to 26, other ASCII is 0, bytes of longer characters share the rest."""
    symbols = np.zeros(256, np.uint8)
    for byte in range(26):
        symbols[ord("a") + byte] = symbols[ord("A") + byte] = byte + 1
    symbols[0x80:0xC0] = 27 + (np.arange(0x80, 0xC0) & 31)  # folds the case of Latin letters with accents
    symbols[0xC0:] = 59 + np.arange(0xC0, 0x100) % 5
    return symbols


BYTE_SYMBOLS = _byte_symbols()


def coded(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Context number and symbol of each byte of a text; the text begins after white space."""
    symbols = BYTE_SYMBOLS[np.frombuffer(b"   " + text.encode(), np.uint8)].astype(np.int32)
    return (symbols[:-3] << 12) | (symbols[1:-2] << 6) | symbols[2:-1], symbols[3:]


def count_contexts(texts: DataFrame, label: str) -> DataFrame:
    """How often each symbol follows each context: ``label``, ``place`` (context and symbol), ``n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, rows in batch.groupby("label"):
                for text in rows["text"]:
                    contexts, symbols = coded(text)
                    places, n = np.unique(contexts.astype(np.int64) * SYMBOLS + symbols, return_counts=True)
                    yield pd.DataFrame({"label": language, "place": places, "n": n})

    counted = texts.where("text is not null").select(F.col(label).alias("label"), "text")
    return (
        counted.mapInPandas(count, "label string, place bigint, n bigint")
        .groupBy("label", "place")
        .agg(F.sum("n").alias("n"))
    )


def _probabilities(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Next-symbol probabilities of contexts (rows) from counts and those of the shorter contexts."""
    total = counts.sum(1, keepdims=True)
    kinds = (counts > 0).sum(1, keepdims=True)
    unseen = np.where(counts > 0, 0, shorter)
    left = unseen.sum(1, keepdims=True)
    escape = np.where(left > 0, kinds, 0)  # nothing to escape to once every symbol was seen
    mass = np.maximum(total + escape, 1)
    lower = unseen * (escape / mass) / np.where(left > 0, left, 1)
    return np.where(total > 0, counts / mass + lower, shorter)


class LanguageModel:
    """Code lengths in bits for every context and symbol, for all languages side by side."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` as from :func:`count_contexts`; at most ``64 ** 4`` rows for each language."""
        self.languages = sorted(counts["label"].unique())
        seen = np.unique(counts["place"].to_numpy(np.int64) // SYMBOLS)
        # Contexts seen in no language share the row of their last two bytes.
        self.row_of = len(seen) + np.arange(CONTEXTS, dtype=np.int32) % SYMBOLS**2
        self.row_of[seen] = np.arange(len(seen))
        bits = [self._bits(counts[counts["label"] == name], seen) for name in self.languages]
        self.bits = np.stack(bits, axis=-1).reshape(-1, len(bits)) if bits else np.empty((0, 0), np.float32)

    @staticmethod
    def _bits(counts: pd.DataFrame, seen: np.ndarray) -> np.ndarray:
        places, n = counts["place"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
        probabilities = np.full((1, SYMBOLS), 1 / SYMBOLS)
        for depth in range(3):
            size = SYMBOLS ** (depth + 1)
            table = np.bincount(places % size, n, size).reshape(-1, SYMBOLS)
            shorter = np.tile(probabilities, (len(table) // len(probabilities), 1))
            probabilities = _probabilities(table, shorter)
        deepest = np.zeros((len(seen), SYMBOLS))
        deepest[np.searchsorted(seen, places // SYMBOLS), places % SYMBOLS] = n
        deepest = _probabilities(deepest, probabilities[seen % SYMBOLS**2])
        return -np.log2(np.concatenate((deepest, probabilities))).astype(np.float32)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's model needs for the text."""
        contexts, symbols = coded(text)
        total = np.zeros(len(self.languages))
        for at in range(0, len(symbols), BYTES_AT_ONCE):
            part = slice(at, at + BYTES_AT_ONCE)
            total += self.bits[self.row_of[contexts[part]] * SYMBOLS + symbols[part]].sum(0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not LETTER.search(text):
            return "und", 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(bits[best] - bits).sum())


def fit(documents: DataFrame, most_documents: int = 2000) -> LanguageModel:
    """Model of every non-null ``lang`` from up to ``most_documents`` texts each."""
    known = documents.where("lang is not null and text is not null and doc_id is not null")
    chosen = sample_per_class(known, "lang", most_documents).select("doc_id")
    return LanguageModel(count_contexts(known.join(chosen, "doc_id", "left_semi"), "lang").toPandas())


def identify(text: Column, model: LanguageModel, spark) -> Column:
    """``lang`` and ``score``, its probability among the model's languages; ``und`` and 0 without any letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return language(text)
