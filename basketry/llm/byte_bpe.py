"""Byte-level BPE encoding and decoding by reduction over a tree of text halves.

A long text is cut in half until the pieces are short, each piece is encoded,
and neighbours are joined on the way up. Two encoded neighbours cannot simply
be appended: a word, a number or a run of white space may have been cut. So a
window around the seam is encoded again. It grows until both of its edges lie
where the split pattern must end a match whatever else the text holds; tokens
outside such edges cannot change, which makes the result the encoding of the
whole text. Decoding concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No alternative of the split pattern runs on past a letter into another kind of character, past a
# digit into another kind, or past anything else into white space, and none looks back.
SURE_END = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=\S)(?=\s)")

# The pattern's engine tries every end of a run of white space and gives up on very long ones.
LONG_SPACE = regex.compile(r"\s{10000,}")

LEAF_CHARS = 8192
FIRST_WINDOW = 64


class Codec:
    """One rank file's vocabulary with the tree-shaped encoder and decoder."""

    def __init__(self, rank_file: str, leaf_chars: int = LEAF_CHARS):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.leaf_chars = leaf_chars
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self._matches, self._one_match = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            for name, pattern in (("split", SPLIT_PATTERN), ("whole", r"(?s:.+)"))
        )

    def _leaf(self, text: str) -> list[int]:
        """Encodes a text at once; long runs of white space are split off by rule.

        The split pattern takes such a run whole at the end of a text, and
        without its last character before anything else.
        """
        ids, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self._matches(text[start : run.start()]) + self._one_match(text[run.start() : end])
            start = end
        return ids + self._matches(text[start:])

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self._leaf(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        size = FIRST_WINDOW
        start = end = None
        while start is None or end is None:
            if start is None:
                # One character more than the window, so that its own first character can follow an end.
                found = SURE_END.search(left, max(0, len(left) - size))
                start = found.start() if found else 0 if size >= len(left) else None
            if end is None:
                ends = [m.start() for m in SURE_END.finditer(right[: size + 1])]
                end = ends[0] if ends else len(right) if size >= len(right) else None
            size *= 2
        kept = len(left_ids) - self._tokens_in(reversed(left_ids), left[start:])
        skipped = self._tokens_in(right_ids, right[:end])
        return left_ids[:kept] + self._leaf(left[start:] + right[:end]) + right_ids[skipped:]

    def _tokens_in(self, ids, text: str) -> int:
        """How many of the ``ids`` from their start make up exactly ``text``."""
        left, n = len(text.encode()), 0
        for i in ids:
            if left <= 0:
                break
            left -= len(self.token_bytes[i])
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.token_bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=4)
def codec(rank_file: str) -> Codec:
    """The codec of a rank file, built once in each Python worker."""
    return Codec(rank_file)


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(text: Column, ranks: str) -> Column:
    """Token ids (array of int) of each whole text; a null or empty text has none.

    ``ranks`` is the path of a rank file that every executor can open.
    """

    @F.pandas_udf("array<int>")
    def token_ids(texts: pd.Series) -> pd.Series:
        encoder = codec(ranks)
        return pd.Series([np.array(encoder.encode(t or ""), dtype=np.int32) for t in texts], dtype=object)

    return token_ids(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that each array of token ids stands for; a null array gives none."""

    @F.pandas_udf("binary")
    def text_bytes(arrays: pd.Series) -> pd.Series:
        decoder = codec(ranks)
        return pd.Series([decoder.decode([] if a is None else a.tolist()) for a in arrays], dtype=object)

    return text_bytes(ids)


def ids_as_bytes(ids: Column) -> Column:
    """Token ids as little-endian unsigned 32-bit integers in a row, the form of training files."""

    @F.pandas_udf("binary")
    def packed(arrays: pd.Series) -> pd.Series:
        return pd.Series([b"" if a is None else a.astype("<u4").tobytes() for a in arrays], dtype=object)

    return packed(ids)


def digests(text: Column, ranks: str) -> Column:
    """Token count, SHA-256 of the packed ids and SHA-256 of the decoded bytes of each text, as a struct.

    For comparing encodings of a whole corpus: ids are packed as in
    :func:`ids_as_bytes`, and only one text's ids are in memory at a time.
    """

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digested(texts: pd.Series) -> pd.DataFrame:
        both_ways = codec(ranks)
        rows = []
        for text in texts:
            ids = both_ways.encode(text or "")
            packed, decoded = np.array(ids, "<u4").tobytes(), both_ways.decode(ids)
            rows.append((len(ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digested(text)
