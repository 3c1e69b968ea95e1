"""SentencePiece encoding and decoding through a table of distinct marked words.

In most models no piece runs on past a white-space marker into the next word. Merges
inside one marked word then never depend on its neighbours, so a text is cut into
marked words (a run of spaces and what follows it), each distinct one is segmented a
single time, and the ids are joined back by position. Most words of a corpus are
repeats, so this needs a fraction of the segmenting that whole texts would take.

Every task keeps its own table and empties it at a fixed size. Segmenting a word again
gives the same ids, so the result does not depend on how rows are dealt out, nothing is
shuffled, and a lost task only rebuilds its table.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER = "▁"  # stands for a space inside pieces
MARKED_WORD = re.compile(" +[^ ]*")
TABLE_CHARS = 16_000_000


class PieceCodec:
    """One model's encoder and decoder.

    Raises ValueError for a model whose pieces cross markers or that rewrites texts
    before cutting them, because its words cannot be segmented apart.
    """

    def __init__(self, model_file: str, table_chars: int = TABLE_CHARS):
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError(f"{model_file}: pieces cross white-space markers")
        if self._model.normalize(" ﬁ  é\t") != f"{MARKER * 2}ﬁ{MARKER * 2}é\t":
            raise ValueError(f"{model_file}: the model normalises texts")
        self._marked = np.array([piece.startswith(MARKER) for piece in pieces])
        self._table_chars = table_chars
        self._new_table()

    def _new_table(self) -> None:
        # Ids are kept packed, as 32-bit integers. A lone marker ends texts that end in one space.
        self._table = {" ": np.array([self._model.piece_to_id(MARKER)], np.int32).tobytes()}
        self._free_chars = self._table_chars

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text, and the end id last."""
        packed = []
        if text:
            # The model puts one space before every text and reads a marker in it as a space.
            words = MARKED_WORD.findall(" " + text.replace(MARKER, " "))
            self._segment(set(words).difference(self._table))
            packed = [self._table[word] for word in words]
            if self._free_chars < 0:
                self._new_table()
        end = np.array([self._model.eos_id()], np.int32).tobytes()
        return np.frombuffer(b"".join(packed) + end, np.int32)

    def _segment(self, missing: set[str]) -> None:
        """Add the ``missing`` words to the table."""
        self._free_chars -= sum(map(len, missing))
        spaced = [word for word in missing if word.startswith("  ")]
        plain = list(missing.difference(spaced))
        # The model itself adds the space that the first word starts with.
        for word, ids in zip(spaced, self._model.encode([word[1:] for word in spaced], num_threads=1)):
            self._table[word] = np.array(ids, np.int32).tobytes()
        if plain:
            # Words with one space each are segmented in one call; a marked piece starts each of them.
            ids = np.array(self._model.encode("".join(plain)[1:]), np.int32)
            starts = np.flatnonzero(self._marked[ids]) * ids.itemsize
            packed = ids.tobytes()
            self._table.update(zip(plain, map(packed.__getitem__, map(slice, starts, [*starts[1:], len(packed)]))))

    def decode(self, ids: np.ndarray) -> str:
        return self._model.decode(ids.tolist())


@lru_cache(maxsize=4)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, loaded once in each Python worker."""
    return PieceCodec(model_file)


def model_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """Path of a model in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(text: Column, model: str) -> Column:
    """Token ids (array of int) of each whole text with the end id last; a null text is an empty one.

    ``model`` is the path of a model file that every executor can open.
    """

    @F.pandas_udf("array<int>")
    def token_ids(texts: pd.Series) -> pd.Series:
        encoder = codec(model)
        return pd.Series([encoder.encode(t or "") for t in texts], dtype=object)

    return token_ids(text)


def decode(ids: Column, model: str) -> Column:
    """The text that each array of token ids stands for; a null array gives an empty one."""

    @F.pandas_udf("string")
    def texts(arrays: pd.Series) -> pd.Series:
        decoder = codec(model)
        return pd.Series(["" if a is None else decoder.decode(a) for a in arrays], dtype=object)

    return texts(ids)


def digests(text: Column, model: str) -> Column:
    """Token count, SHA-256 of the ids as text and SHA-256 of the decoded text, as a struct.

    For comparing encodings of a whole corpus. The ids are written as decimals with one
    space between them; only one text's ids are in memory at a time.
    """

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digested(texts: pd.Series) -> pd.DataFrame:
        both_ways = codec(model)
        rows = []
        for text in texts:
            ids = both_ways.encode(text or "")
            written, decoded = " ".join(map(str, ids.tolist())), both_ways.decode(ids)
            rows.append((len(ids), sha256(written.encode()).hexdigest(), sha256(decoded.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digested(text)
